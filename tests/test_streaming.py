"""The two-sink ingest stream: batches, restarts, failures, file caps and late or repeated orders."""

from __future__ import annotations

import datetime as dt

import pytest

from ordertide.operators import ingest
from ordertide.plans import flows
from ordertide.schemas import ENVELOPE, QUARANTINE
from ordertide.sources.tables import read_table
from support import data_dir


def made_up_messages(spark, payloads, first_offset=0):
    # Made-up order payloads for the test, one message each, in partition 0.
    rows = [
        (b"c-1", p.encode("utf-8"), "orders.v1", 0, first_offset + i, dt.datetime(2026, 1, 1))
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, ENVELOPE)


def payload(order_id, ts="2026-01-01T00:00:00+00:00"):
    return (
        '{"order_id": "%s", "customer_id": "c-1", "ts": "%s", "items": [{"product_id": "P1", "qty": 1, '
        '"unit_price": 2.0, "category": "toys"}], "total_amount": 2.0, "country": "DE"}' % (order_id, ts)
    )


def test_writers_of_a_date_take_a_large_backlog_in_parts(spark, tmp_path, monkeypatch):
    messages = read_table(spark, data_dir("sf0.001"), "order_messages")
    messages.repartition(3).write.parquet(f"{tmp_path}/order_messages.parquet")
    monkeypatch.setattr(flows, "BYTES_PER_WRITER", 1)  # less than any file, so each is a part
    files = [r["file_rows"] for r in flows.bronze_file_layout(spark, str(tmp_path)).collect()]
    assert len(files) == 3
    assert sum(files) == flows.bronze_ingest(spark, str(tmp_path)).count()
