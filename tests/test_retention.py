"""Predicted returns against what happened, and against everyone's average."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from ordertide.operators import sales
from ordertide.operators.retention import returning_customers
from support import assert_same_rows, data_dir, spark_rows


def test_prediction_beats_the_true_average(spark):
    silver = sales.silver_orders(spark.read.parquet(f"{data_dir('sf0.1')}/bronze_orders.parquet"))
    rows = returning_customers(silver).collect()
    share = sum(r["returned"] for r in rows) / len(rows)
    error = sum((r["probability"] - r["returned"]) ** 2 for r in rows) / len(rows)
    assert error <= 0.97 * share * (1 - share)
    assert all(0 <= r["probability"] <= 1 for r in rows) and len({r["customer_id"] for r in rows}) == len(rows)


def test_later_orders_tell_only_who_returned(spark):
    # Made up: customer k orders every k + 1 days; the last four weeks are the test days.
    last = date(2026, 6, 30)
    orders = [(f"C{k}", last - timedelta(days=d)) for k in range(90) for d in range(k % 7, 200, k + 1)] + [("new", last)]
    silver = spark.createDataFrame(orders, "customer_id string, order_date date")
    found = returning_customers(silver)
    assert {r["customer_id"]: r["returned"] for r in found.collect()} == {
        c: any(o == c and (last - d).days < 28 for o, d in orders) for c in {o for o, d in orders if (last - d).days >= 28}
    }
    fewer = silver.filter((F.datediff(F.lit(last), "order_date") >= 28) | (F.col("customer_id") == "new"))
    assert_same_rows(spark_rows(returning_customers(fewer).drop("returned")), spark_rows(found.drop("returned")))
    few = returning_customers(silver.filter("customer_id in ('C3', 'new') and order_date > '2026-05-20'"))
    assert [tuple(r) for r in few.collect()] == [("C3", 0.5, True)]
    assert returning_customers(silver.limit(0)).collect() == []
