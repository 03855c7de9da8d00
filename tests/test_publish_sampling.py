"""Publishing and sampling jobs: round trips through the message log and laws of the sample."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ordertide.operators import preview, sampling
from ordertide.plans import batch, flows
from ordertide.schemas import DEFAULT_TOPIC
from ordertide.sources.dimensions import customer_csv_scan, product_csv_scan
from support import data_dir, duck

FOLDERS = ["sf0.001", "odd"]
FIELDS = {"order_id", "customer_id", "ts", "items", "total_amount", "country"}
UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def cents(price):
    if price is None or not math.isfinite(price):
        return None
    return Decimal(repr(price)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def expected_events(folder: str) -> dict[str, dict]:
    """Order events rebuilt from the SQL restatements of nesting and country lookup."""
    con = duck(data_dir(folder))
    sql = f"""
    SELECT n.order_id, h.customer_id, h.ts, n.items, h.country
    FROM ({batch.NESTED_ORDERS_SQL}) n JOIN ({batch.HEADER_COUNTRIES_SQL}) h USING (order_id)
    """
    out = {}
    for order_id, customer_id, ts, items, country in con.execute(sql).fetchall():
        priced = [dict(i, unit_price=cents(i["unit_price"])) for i in items]
        parts = [None if i["qty"] is None or i["unit_price"] is None else i["qty"] * i["unit_price"] for i in priced]
        total = None if any(p is None for p in parts) else float(sum(parts, Decimal(0)))
        if ts is not None:
            ts = ts.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S+00:00")
        out[order_id] = {
            "order_id": order_id,
            "customer_id": customer_id,
            "ts": ts,
            "items": [dict(i, unit_price=None if i["unit_price"] is None else float(i["unit_price"])) for i in priced],
            "total_amount": total,
            "country": country,
        }
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_published_messages_round_trip(spark, folder):
    want = expected_events(folder)
    messages = flows.order_publish(spark, data_dir(folder)).collect()
    assert len(messages) == len(want)
    seen = set()
    for m in messages:
        value = json.loads(bytes(m["value"]).decode("utf-8"))
        assert set(value) == FIELDS
        assert value == want[value["order_id"]]
        assert m["topic"] == DEFAULT_TOPIC
        key = None if m["key"] is None else bytes(m["key"]).decode("utf-8")
        assert key == value["customer_id"]
        seen.add(value["order_id"])
    assert seen == set(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_orders_land_in_bronze(spark, folder):
    want = expected_events(folder)
    bronze = flows.orders_to_bronze(spark, data_dir(folder)).collect()
    assert sorted(r["order_id"] for r in bronze) == sorted(want)
    for r in bronze:
        w = want[r["order_id"]]
        assert r["customer_id"] == w["customer_id"] and r["country"] == w["country"]
        assert r["kafka_key"] == w["customer_id"]
        assert [i.asDict() for i in r["items"]] == w["items"]
        assert r["total_amount"] == w["total_amount"]
        stamped = None if r["ts"] is None else r["ts"].strftime("%Y-%m-%dT%H:%M:%S+00:00")
        assert stamped == w["ts"]


def test_export_preview_shows_first_five_of_one_batch(spark):
    rows = flows.export_latest_orders(spark, data_dir("sf0.001")).collect()
    assert [list(r.asDict()) for r in rows[:1]] == [preview.PREVIEW_COLUMNS]
    assert len({r["ingested_at"] for r in rows}) == 1
    assert [r["order_id"] for r in rows] == sorted(expected_events("sf0.001"))[:5]


def sample(spark, folder, n, seed, customers=None, products=None):
    path = data_dir(folder)
    customers = customers if customers is not None else customer_csv_scan(spark, path)
    products = products if products is not None else product_csv_scan(spark, path)
    ts = F.lit(datetime(2026, 1, 1, tzinfo=timezone.utc))
    return sampling.sample_order_table(spark, customers, products, n, seed, ts)


def test_sample_is_reproducible_under_any_partitioning(spark):
    path = data_dir("sf0.001")
    first = sorted(map(tuple, sample(spark, "sf0.001", 500, 7).collect()), key=repr)
    customers = customer_csv_scan(spark, path).repartition(5)
    products = product_csv_scan(spark, path).repartition(3)
    again = sorted(map(tuple, sample(spark, "sf0.001", 500, 7, customers, products).collect()), key=repr)
    assert first == again
    other = {r["order_id"] for r in sample(spark, "sf0.001", 500, 8).collect()}
    assert other.isdisjoint(r[0] for r in first)


def test_sample_draws_from_the_dimensions(spark):
    path = data_dir("sf0.01")
    n = 12_000
    rows = sample(spark, "sf0.01", n, 42).collect()
    assert len(rows) == n
    assert len({r["order_id"] for r in rows}) == n and all(UUID.match(r["order_id"]) for r in rows)
    customers = {(r["customer_id"], r["country"]) for r in customer_csv_scan(spark, path).collect()}
    ranges: dict[tuple, list] = {}
    for p in product_csv_scan(spark, path).collect():
        ranges.setdefault((p["product_id"], p["category"]), []).append((p["price_min"], p["price_max"]))
    sizes = Counter()
    qtys = Counter()
    for r in rows:
        assert (r["customer_id"], r["country"]) in customers
        sizes[len(r["items"])] += 1
        total = Decimal(0)
        for item in r["items"]:
            qtys[item["qty"]] += 1
            price = Decimal(repr(item["unit_price"]))
            assert price == price.quantize(Decimal("0.01"))
            bounds = ranges[(item["product_id"], item["category"])]
            assert any(min(lo, hi) <= item["unit_price"] <= max(lo, hi) for lo, hi in bounds)
            total += item["qty"] * price
        assert r["total_amount"] == float(total)
    assert set(sizes) == {1, 2, 3} and set(qtys) == {1, 2, 3}
    for counts, draws in ((sizes, n), (qtys, sum(qtys.values()))):
        for k in (1, 2, 3):
            assert abs(counts[k] - draws / 3) <= 5 * math.sqrt(draws * (1 / 3) * (2 / 3))


def test_sampled_orders_publish_and_land(spark):
    path = data_dir("sf0.001")
    orders = flows.sample_order_table(spark, path)
    n = 25 * customer_csv_scan(spark, path).count()
    assert orders.count() == n
    ids = {r["order_id"] for r in orders.collect()}
    published = flows.sampled_order_publish(spark, path).collect()
    assert {json.loads(bytes(m["value"]))["order_id"] for m in published} == ids
    landed = flows.sampled_orders_to_bronze(spark, path)
    assert landed.count() == n
    assert {r["order_id"] for r in landed.select("order_id").collect()} == ids


def test_dense_index_handles_heavy_copies(spark):
    # Made-up customer rows: one row copied 250,001 times (three chunks), a few others, a NULL country.
    hot = spark.range(250_001).select(F.lit("c-hot").alias("customer_id"), F.lit("DE").alias("country"))
    rest = spark.createDataFrame([("c-1", "FR"), ("c-2", None), ("c-1", "FR")], "customer_id string, country string")
    dim = hot.unionByName(rest).repartition(7)
    indexed = sampling.dense_index(dim, "idx")
    stats = indexed.agg(F.count("*").alias("n"), F.countDistinct("idx").alias("d"), F.min("idx"), F.max("idx")).first()
    assert tuple(stats) == (250_004, 250_004, 0, 250_003)
    counts = {(r["customer_id"], r["country"]): r["count"] for r in indexed.groupBy("customer_id", "country").count().collect()}
    assert counts == {("c-hot", "DE"): 250_001, ("c-1", "FR"): 2, ("c-2", None): 1}
    again = sampling.dense_index(dim.repartition(3), "idx")
    assert sorted(map(tuple, again.filter("customer_id != 'c-hot'").collect()), key=repr) == sorted(
        map(tuple, indexed.filter("customer_id != 'c-hot'").collect()), key=repr
    )
