"""Each batch query against its plain-SQL restatement, on the small and the odd tables."""

import pytest

from ordertide.plans import batch
from support import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = {
    "order_total": (batch.order_total, batch.ORDER_TOTALS_SQL, False),
    "audit_required_fields": (batch.audit_required_fields, batch.ORDERS_MISSING_FIELDS_SQL, False),
    "audit_item_bounds": (batch.audit_item_bounds, batch.ITEMS_OUT_OF_BOUNDS_SQL, False),
    "audit_order_totals": (batch.audit_order_totals, batch.ORDER_TOTAL_MISMATCHES_SQL, False),
    "audit_customer_country": (batch.audit_customer_country, batch.CUSTOMER_COUNTRY_MISMATCHES_SQL, False),
    "audit_dimensions": (batch.audit_dimensions, batch.DIMENSION_RULE_COUNTS_SQL, False),
    "bronze_audit_report": (batch.bronze_audit_report, batch.AUDIT_COUNTS_BY_DATE_SQL, False),
    "latest_orders": (batch.latest_orders, batch.LATEST_INGESTED_ORDERS_SQL, True),
    "attach_product": (batch.attach_product, batch.LINE_CATEGORIES_SQL, False),
    "attach_customer": (batch.attach_customer, batch.HEADER_COUNTRIES_SQL, False),
    "nest_order_lines": (batch.nest_order_lines, batch.NESTED_ORDERS_SQL, False),
    "customer_csv_scan": (batch.customer_csv_scan, batch.CUSTOMER_DIMENSION_SQL, False),
    "product_csv_scan": (batch.product_csv_scan, batch.PRODUCT_DIMENSION_SQL, False),
    "repeated_orders": (batch.repeated_orders, batch.REPEATED_ORDERS_SQL, False),
    "arrival_lag": (batch.arrival_lag, batch.ARRIVAL_LAG_SQL, False),
    "latest_order_per_customer": (batch.latest_order_per_customer, batch.LATEST_ORDER_PER_CUSTOMER_SQL, False),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    job, sql, ordered = CASES[name]
    path = data_dir(folder)
    if name == "product_csv_scan" and folder == "odd":
        pytest.skip("the odd product table holds non-numeric prices, which this scan must reject")
    df = job(spark, path)
    expected = duck_rows(duck(path), sql)
    assert df.columns == [d for d in duck(path).execute(sql).fetch_df().columns]
    assert_same_rows(spark_rows(df), expected, ordered=ordered)
