"""The quarantine report against a brute-force Python grouping of the quarantine rows."""

from __future__ import annotations

import collections
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ordertide.operators import ingest, quarantine
from ordertide.plans import batch
from ordertide.schemas import ENVELOPE
from support import data_dir
from test_plans import PYTHON_NODES, plan

COLUMNS = ["arrival_date", "reject_reason", "messages", "distinct_keys", "keyless_messages", "first_arrival", "last_arrival"]


def python_report(rows) -> dict:
    """Group quarantine rows by UTC arrival date and reason in plain Python."""
    groups = collections.defaultdict(list)
    for r in rows:
        groups[(r["kafka_timestamp"].date(), r["reject_reason"])].append(r)
    out = {}
    for (day, reason), members in groups.items():
        stamps = [m["kafka_timestamp"] for m in members]
        out[(day, reason)] = (
            len(members),
            len({m["kafka_key"] for m in members if m["kafka_key"] is not None}),
            sum(m["kafka_key"] is None for m in members),
            min(stamps),
            max(stamps),
        )
    return out


def spark_report(df) -> dict:
    return {
        (r["arrival_date"], r["reject_reason"]): tuple(r[c] for c in COLUMNS[2:])
        for r in df.collect()
    }


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_report_matches_python_grouping(spark, folder):
    path = data_dir(folder)
    report = batch.quarantine_report(spark, path)
    assert report.columns == COLUMNS
    messages = spark.read.parquet(f"{path}/order_messages.parquet")
    rows = ingest.quarantined(messages, ingest.STRICT, F.lit(None).cast("timestamp")).collect()
    expected = python_report(rows)
    assert expected
    assert spark_report(report) == expected


def test_report_on_made_up_messages(spark):
    # Made-up messages: a hot key, copies of one message, a keyless message,
    # an accepted order, and two messages either side of UTC midnight.
    day = dt.datetime(2024, 5, 1, 23, 59, 59)
    night = dt.datetime(2024, 5, 2, 0, 0, 1)
    good = b'{"order_id": "o-1", "customer_id": "c-1", "ts": "2024-05-01T10:00:00Z", "items": [], "total_amount": 0, "country": "DE"}'
    rows = [(b"hot", b"", "t", 0, i, day) for i in range(5)]
    rows += [(b"copy", b"not json", "t", 1, 7, day)] * 3
    rows += [(None, b"  ", "t", 2, 1, day), (b"ok", good, "t", 2, 2, day)]
    rows += [(b"late", b'{"ts": "soon"}', "t", 3, 1, day), (b"late", b'{"ts": "soon"}', "t", 3, 2, night)]
    report = quarantine.quarantine_report(
        ingest.quarantined(spark.createDataFrame(rows, ENVELOPE), ingest.STRICT, F.lit(None).cast("timestamp"))
    )
    assert spark_report(report) == {
        (day.date(), "empty_payload"): (6, 1, 1, day, day),
        (day.date(), "malformed_payload"): (3, 1, 0, day, day),
        (day.date(), "bad_timestamp"): (1, 1, 0, day, day),
        (night.date(), "bad_timestamp"): (1, 1, 0, night, night),
    }


def test_report_aggregates_partially_before_each_shuffle(spark):
    text = plan(batch.quarantine_report(spark, data_dir("sf0.001")))
    assert not [node for node in PYTHON_NODES if node in text]
    nodes = re.split(r"\n\(\d+\) ", text)[1:]
    shuffles = [i for i, node in enumerate(nodes) if node.startswith("Exchange") and "hashpartitioning" in node]
    assert len(shuffles) == 2
    for i in shuffles:
        assert nodes[i - 1].startswith("HashAggregate") and "partial_" in nodes[i - 1]
