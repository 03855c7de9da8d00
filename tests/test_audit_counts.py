"""The single-pass audit counts against counts taken from the per-row audit listings."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordertide.operators import audits, ingest
from ordertide.plans import batch
from ordertide.sources.tables import read_table
from support import data_dir


def listed_counts(bronze, products, customers) -> Counter:
    """Rule counts rebuilt from the listings each audit returns."""
    counts = Counter({rule: 0 for rule in audits.REPORT_RULES})
    for df in (audits.audit_required_fields(bronze), audits.audit_item_bounds(bronze, products)):
        for row in df.select(F.explode("violations").alias("rule")).groupBy("rule").count().collect():
            counts[row["rule"]] += row["count"]
    counts["total_mismatch"] += audits.audit_order_totals(bronze).count()
    for row in audits.audit_customer_country(bronze, customers).groupBy("reason").count().collect():
        counts[row["reason"]] += row["count"]
    return counts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_message_audits_match_listings(spark, folder):
    path = data_dir(folder)
    messages = read_table(spark, path, "order_messages")
    products = read_table(spark, path, "dim_products")
    customers = read_table(spark, path, "dim_customers")
    parsed = ingest.parse_messages(messages, ingest.STRICT)
    expected = listed_counts(ingest.accepted(parsed), products, customers)
    expected.update({reason: 0 for reason in ingest.STRICT_REASONS})
    rejected = ingest.rejected(parsed, with_reason=True)
    for row in rejected.groupBy("reject_reason").count().collect():
        expected[row["reject_reason"]] += row["count"]

    got = {r["rule"]: r["violations"] for r in batch.message_audits(spark, path).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_per_date_sums_to_listings(spark, folder):
    path = data_dir(folder)
    bronze = read_table(spark, path, "bronze_orders")
    products = read_table(spark, path, "dim_products")
    customers = read_table(spark, path, "dim_customers")
    report = batch.bronze_audit_report(spark, path)
    summed = {r["rule"]: r["v"] for r in report.groupBy("rule").agg(F.sum("violations").alias("v")).collect()}
    assert summed == dict(listed_counts(bronze, products, customers))
    per_date = report.groupBy("p_date").agg(F.max("row_count").alias("n"), F.min("row_count").alias("m")).collect()
    assert all(r["n"] == r["m"] for r in per_date)
    assert sum(r["n"] for r in per_date) == bronze.count()
