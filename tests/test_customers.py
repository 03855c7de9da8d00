"""Customer histories, active customers and unusual hours."""

from datetime import date

import pytest

from ordertide.operators import audience, hours
from ordertide.plans import customers, sales
from support import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = {
    "country_at_order_time": (customers.country_at_order_time, customers.COUNTRY_AT_ORDER_TIME_SQL),
    "unusual_sales_hours": (sales.unusual_sales_hours, sales.UNUSUAL_SALES_HOURS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    con = duck(data_dir(folder))
    result = job(spark, data_dir(folder))
    assert result.columns == [c[0] for c in con.execute(sql).description]
    assert_same_rows(spark_rows(result), duck_rows(con, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_customers_are_near_the_exact_count(spark, folder):
    found = {r[0]: r[1:] for r in map(tuple, customers.active_customers(spark, data_dir(folder)).collect())}
    exact = {r[0]: r[1:] for r in duck(data_dir(folder)).execute(customers.ACTIVE_CUSTOMERS_SQL).fetchall()}
    assert found.keys() == exact.keys()
    for day, counts in exact.items():
        assert all(abs(a - b) <= max(1, 0.05 * b) for a, b in zip(found[day], counts, strict=True)), day


def test_summaries_count_any_range_and_stand_repeats(spark):
    # Made-up orders: customer k orders on day 1 + k % 3.
    silver = spark.createDataFrame([(f"C{k}", date(2026, 1, 1 + k % 3)) for k in range(300)] * 2, "customer_id string, order_date date")
    summaries = audience.daily_audience(silver)
    for first, last, exact in ((1, 1, 100), (1, 2, 200), (2, 9, 200), (5, 9, 0)):
        for some in (summaries, summaries.unionByName(summaries)):
            count = audience.customers_between(some, date(2026, 1, first), date(2026, 1, last)).first()[0]
            assert abs(count - exact) <= 0.05 * exact


def test_planted_hours_are_found(spark):
    # Made-up hours of ten weeks: 20 to 22 orders each, but for an outage and a rush.
    planted = {500: 0, 901: 90}
    hourly = spark.range(10 * 7 * 24).selectExpr("id", "timestamp_seconds(id * 3600) AS hour_start", "20 + id % 11 % 3 AS orders")
    for hour, orders in planted.items():
        hourly = hourly.selectExpr("id", "hour_start", f"CASE WHEN id = {hour} THEN {orders} ELSE orders END AS orders")
    found = hours.unusual_hours(hourly.drop("id")).filter("unusual").selectExpr("unix_seconds(hour_start) DIV 3600", "orders").collect()
    assert {tuple(r) for r in found} == set(planted.items())


def test_empty_tables(spark, tmp_path):
    for table in ("bronze_orders", "order_heads"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (customers.active_customers, customers.country_at_order_time, sales.unusual_sales_hours):
        assert job(spark, str(tmp_path)).count() == 0
