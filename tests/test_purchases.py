"""Purchase sequences against brute force; recommendations against what sells best."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ordertide.operators import sales
from ordertide.operators.recommend import recommend_products
from ordertide.operators.sequences import purchase_sequences
from support import assert_same_rows, data_dir, spark_rows

SILVER = "customer_id string, ts timestamp, order_date date, items array<struct<product_id:string>>"


def made_up_orders(spark, orders):
    """A Silver-like table from (customer, day, products)."""
    start = datetime(2026, 1, 1)
    rows = [(c, start + timedelta(days=d), date(2026, 1, 1) + timedelta(days=d), [(p,) for p in products]) for c, d, products in orders]
    return spark.createDataFrame(rows, SILVER)


def brute_force(orders, least):
    """Frequent sequences by trying every continuation of every frequent one."""
    histories = {}
    for customer, day, products in orders:
        histories.setdefault(customer, {}).setdefault(day, set()).update(products)

    def has(history, sequence):
        days = iter(sorted(history))
        return all(any(p in history[d] for d in days) for p in sequence)

    products = sorted({p for _, _, some in orders for p in some})
    found, level = {}, [()]
    while level:
        counts = {s + (p,): sum(has(h, s + (p,)) for h in histories.values()) for s in level for p in products}
        level = [s for s, n in counts.items() if n >= least]
        found |= {s: counts[s] for s in level if len(s) > 1}
    return found


@pytest.mark.parametrize("least", [3, 8])
def test_sequences_equal_brute_force(spark, tmp_path, least):
    draw = random.Random(least)
    orders = [(f"C{draw.randrange(14)}", draw.randrange(12), draw.choices("abcde", [5, 4, 3, 1, 1], k=draw.randint(1, 3))) for _ in range(110)]
    found = purchase_sequences(made_up_orders(spark, orders), str(tmp_path / "run"), 0.01, least)
    rows = {tuple(r["products"]): r["customers"] for r in found.collect()}
    assert rows == brute_force(orders, least) and len(rows) == found.count()
    assert max(map(len, rows)) > 2


def test_share_is_taken_of_all_customers(spark, tmp_path):
    orders = [(f"C{k}", d, ["ab"[d]]) for k in range(7) for d in range(2)] + [(f"D{k}", 0, ["c"]) for k in range(343)]
    silver = made_up_orders(spark, orders)
    assert purchase_sequences(silver, str(tmp_path / "at"), 0.02).collect() == [(["a", "b"], 7)]  # 7 of 350
    assert purchase_sequences(silver, str(tmp_path / "above"), 0.0201).collect() == []
    assert purchase_sequences(silver.limit(0), str(tmp_path / "none")).collect() == []


def test_recommendations_follow_taste(spark):
    draw = random.Random(1)
    # Made up: even customers buy from one half of the products, odd ones from the other.
    taste = lambda c: f"{'ab'[c % 2]}{min(29, int(draw.expovariate(0.1)))}"
    orders = [(f"C{c}", 7 * k, [taste(c), taste(c)]) for c in range(300) for k in range(4)]
    silver = made_up_orders(spark, orders)
    rows = recommend_products(silver).collect()
    assert Counter(r["customer_id"] for r in rows) == {f"C{c}": 10 for c in range(300)}
    assert len({(r["customer_id"], r["product_id"]) for r in rows}) == len(rows) == len({(r["customer_id"], r["rank"]) for r in rows})
    assert sum(r["product_id"][0] == "ab"[int(r["customer_id"][1:]) % 2] for r in rows) >= 0.9 * len(rows)
    later = {(c, p) for c, d, products in orders if d >= 8 for p in products}
    assert all(r["bought"] == ((r["customer_id"], r["product_id"]) in later) for r in rows)
    # Orders of the last days change no recommendation.
    fewer = silver.filter("order_date < '2026-01-09' or customer_id = 'C0'")
    assert_same_rows(spark_rows(recommend_products(fewer).drop("bought")), [r[:3] for r in spark_rows(spark.createDataFrame(rows))])
    assert recommend_products(silver.limit(0)).collect() == []


def test_recommendations_hit_as_often_as_best_sellers(spark):
    silver = sales.silver_orders(spark.read.parquet(f"{data_dir('sf0.01')}/bronze_orders.parquet")).cache()
    bought = silver.select("customer_id", "order_date", F.explode("items.product_id").alias("product_id"))
    first_day = F.date_sub(silver.agg(F.max("order_date")).scalar(), 13)
    earlier, later = bought.filter(F.col("order_date") < first_day), bought.filter(F.col("order_date") >= first_day)
    best = earlier.groupBy("product_id").agg(F.countDistinct("customer_id").alias("n")).orderBy(F.desc("n"), "product_id").limit(10)
    hits = later.select("customer_id", "product_id").distinct().join(best, "product_id").join(earlier, "customer_id", "left_semi").count()
    assert recommend_products(silver).filter("bought").count() >= 0.9 * hits
