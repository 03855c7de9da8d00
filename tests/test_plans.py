"""Physical plans: top-k for the preview, pruned scans, one pass, and no Python evaluation."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from ordertide.plans import batch
from support import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
BATCH_JOBS = {
    name: fn
    for name, fn in inspect.getmembers(batch, inspect.isfunction)
    if fn.__module__ == batch.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
}


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_python_evaluation(spark, name):
    text = plan(BATCH_JOBS[name](spark, data_dir("sf0.001")))
    assert not [node for node in PYTHON_NODES if node in text]


def test_preview_is_a_top_k(spark):
    assert "TakeOrderedAndProject" in plan(batch.latest_orders(spark, data_dir("sf0.001")))


def test_total_audit_reads_only_its_columns(spark):
    text = plan(batch.audit_order_totals(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<.*>)", text)
    assert len(schemas) == 1
    # Top-level columns are pruned; fields inside the items array are read whole.
    for unused in ("kafka_key", "customer_id", "country", "ingested_at", "kafka_timestamp"):
        assert unused not in schemas[0]


def test_message_audits_scan_the_log_once(spark):
    text = plan(batch.message_audits(spark, data_dir("sf0.001")))
    assert len(re.findall(r"Location: .*order_messages\.parquet", text)) == 1


def test_report_scans_bronze_once(spark):
    text = plan(batch.bronze_audit_report(spark, data_dir("sf0.001")))
    assert len(re.findall(r"Location: .*bronze_orders\.parquet", text)) == 1
