"""Days replaced and cleaned up while others read them."""

from datetime import date

from pyspark.sql.types import DateType, LongType, StructField, StructType

from ordertide.streaming.versions import DailyTable

SCHEMA = StructType([StructField("order_date", DateType()), StructField("n", LongType())])


def day(k):
    return date(2026, 1, k)


def replace(spark, table, batch, **rows):
    """Make each day (d1=n) hold one row with n, or none for n=None."""
    days = [(day(int(d[1:])), n) for d, n in rows.items()]
    held = spark.createDataFrame([r for r in days if r[1] is not None], SCHEMA)
    table.replace(held, spark.createDataFrame([(d,) for d, _ in days], "order_date date"), batch)


def content(table, spark, before=None):
    return {r["order_date"].day: r["n"] for r in table.read(spark, before).collect()}


def test_clean_up_keeps_what_readers_need(spark, tmp_path):
    table = DailyTable(str(tmp_path), SCHEMA)
    replace(spark, table, 0, d1=10, d2=20, d3=30)
    for batch in (1, 2, 3):
        replace(spark, table, batch, d1=10 + batch)
    replace(spark, table, 3, d1=14, d3=None)  # batch 3 is tried again, and day 3 loses its rows
    reader = table.read(spark, before=3)
    for _ in range(2):
        table.clean(spark, keep=1)
        assert content(table, spark) == {1: 14, 2: 20}
        assert content(table, spark, before=3) == {1: 12, 2: 20, 3: 30}
        assert {r["order_date"].day: r["n"] for r in reader.collect()} == {1: 12, 2: 20, 3: 30}
        assert {tuple(r) for r in table.stored_versions(spark).collect()} == {(day(1), 2), (day(2), 1), (day(3), 1)}
    replace(spark, table, 3, d1=15, d3=31)  # and once more after the clean-up
    assert content(table, spark) == {1: 15, 2: 20, 3: 31}


def test_clean_up_leaves_other_runs_alone(spark, tmp_path):
    for batch in (0, 1, 2):
        table = DailyTable(str(tmp_path), SCHEMA)
        replace(spark, table, batch, d1=batch)
        table.clean(spark, keep=0)
    assert content(table, spark) == {1: 2}
    assert table.stored_versions(spark).first()["stored_versions"] == 3
