"""Erased customers are gone from every table and file, and stay away."""

from datetime import datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ordertide.operators import ingest, sales
from ordertide.plans import flows
from ordertide.schemas import BRONZE, STRICT_QUARANTINE
from ordertide.streaming.erasure import OrderTables, names_customer
from support import assert_same_rows, data_dir, spark_rows

ITEM = '[{"product_id":"p","qty":1,"unit_price":2.0,"category":"c"}]'


def messages(spark, rows):
    """Made-up messages (offset, key, order, customer); without an order the text stands in its place."""
    def text(order, customer):
        return customer if order is None else f'{{"order_id":"{order}","customer_id":"{customer}","ts":"2026-01-0{order[1]}T00:00:00Z","items":{ITEM},"total_amount":2.0,"country":"DE"}}'

    rows = [(k and bytearray(k.encode()), bytearray(text(o, c).encode()), "t", 0, n, datetime(2026, 1, 1, 0, n, tzinfo=timezone.utc)) for n, k, o, c in rows]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")


def land(tables, table):
    clock = F.lit(datetime(2026, 3, 1, tzinfo=timezone.utc))
    tables.land(ingest.accepted(ingest.parse_messages(table, ingest.STRICT, clock)), ingest.quarantined(table, ingest.STRICT, clock))


def places(tables, spark):
    return {(r["layer"], r["offset"]) for r in tables.rows(spark).collect()}


def test_erasure(spark, tmp_path):
    sent = messages(spark, [
        (0, "C1", "o1", "C1"), (1, "C2", "o2", "C2"), (2, "C1", "o2", "C1"), (3, "C1", "o3", "C2"), (4, "C11", "o4", "C11"), (5, None, "o5", "C1"),
        (6, "C1", None, "broken"), (7, None, None, "by C1!"), (8, None, None, "by C11 or xC1"), (9, "c1", None, "c1"), (10, None, "o6", "c1"),
    ])
    tables = OrderTables(str(tmp_path))
    land(tables, sent)
    assert places(tables, spark) == {("bronze", k) for k in (0, 1, 2, 3, 4, 5, 10)} | {("quarantine", k) for k in (6, 7, 8, 9)} | {("silver", k) for k in (0, 2, 3, 4, 5, 10)}

    left = {("bronze", k) for k in (1, 4, 10)} | {("quarantine", 8), ("quarantine", 9)} | {("silver", k) for k in (1, 4, 10)}
    for _ in range(2):
        assert tables.erase(spark, ["C1", None]) == []
        assert places(tables, spark) == left
    land(tables, sent)  # the topic is read again
    assert places(tables, spark) == left
    land(tables, messages(spark, [(11, "C3", "o1", "C3")]))
    assert places(tables, spark) == left | {("bronze", 11), ("silver", 11)}
    for file in tmp_path.rglob("*.parquet"):
        for row in pq.ParquetFile(file).read().to_pylist():
            assert "C1" not in (row.get("customer_id"), row.get("kafka_key")) and "by C1!" != row.get("_corrupt")

    # Another run may not remove the files, so it names them.
    later = OrderTables(str(tmp_path)).erase(spark, ["C3"])
    assert later and all(Path(folder.removeprefix("file:")).is_dir() for folder in later)


def test_empty_tables_and_unusual_ids(spark, tmp_path):
    tables = OrderTables(str(tmp_path))
    tables.land(spark.createDataFrame([], BRONZE), spark.createDataFrame([], STRICT_QUARANTINE))
    assert tables.erase(spark, ["a"]) == [] and tables.erase(spark, []) == []
    assert tables.rows(spark).collect() == []
    texts = spark.createDataFrame([(t,) for t in ("a.b", "(a.b)", "axb", "äa.b", "a.b٣", "x \\E|y")], "text string")
    hits = lambda *ids: [r[0] for r in texts.filter(names_customer(F.col("text"), ids)).collect()]
    assert hits("a.b", "") == ["a.b", "(a.b)"]
    assert hits("\\E|y") == ["x \\E|y"]
    assert hits("") == []


def test_other_rows_stay(spark):
    for folder in ("sf0.001", "odd"):
        bronze = spark.read.parquet(f"{data_dir(folder)}/bronze_orders.parquet")
        customer = bronze.filter("customer_id is not null and customer_id != ''").groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").first()[0]
        found = flows.customer_erasure(spark, data_dir(folder), (customer,))
        kept = bronze.filter(~F.col("customer_id").eqNullSafe(customer) & ~F.col("kafka_key").eqNullSafe(customer))
        columns = ["topic", "partition", "offset", "customer_id"]
        for layer, expected in (("bronze", kept), ("silver", sales.silver_orders(kept))):
            assert_same_rows(spark_rows(found.filter(F.col("layer") == layer).select(columns)), spark_rows(expected.select(columns)))
