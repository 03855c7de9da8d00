"""Ingest jobs against brute-force Python readings of the same messages."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordertide.functions import event_time
from ordertide.operators import ingest
from ordertide.plans import batch, flows
from ordertide.schemas import BRONZE, QUARANTINE, STRICT_QUARANTINE
from ordertide.sources.tables import read_table, table_path
from support import data_dir

FOLDERS = ["sf0.001", "odd"]
WHITE = " \t\r\n"


def python_messages(folder: str) -> list[dict]:
    return pq.read_table(table_path(data_dir(folder), "order_messages")).to_pylist()


def decoded(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", errors="replace")


def blank(value: bytes | None) -> bool:
    return value is None or decoded(value).strip(WHITE) == ""


def key(row) -> tuple:
    return (row["topic"], row["partition"], row["offset"])


def python_event_time(text: str) -> dt.datetime | None:
    """ISO-8601 reading written independently of the library, with datetime."""
    s = text.strip(" \t\n\r\x0b\x0c")
    offset = dt.timedelta(0)
    zoned = False
    if s.endswith("Z"):
        s, zoned = s[:-1], True
    elif len(s) >= 6 and s[-6] in "+-" and s[-3] == ":" and s[-5:-3].isdigit() and s[-2:].isdigit():
        hours, minutes = int(s[-5:-3]), int(s[-2:])
        if hours > 23 or minutes > 59:
            return None
        offset = dt.timedelta(hours=hours, minutes=minutes) * (1 if s[-6] == "+" else -1)
        s, zoned = s[:-6], True
    date_text, time_text = s, None
    for sep in "T ":
        if sep in s:
            date_text, time_text = s.split(sep, 1)
            break
    if zoned and time_text is None:
        return None
    date_parts = date_text.split("-")
    widths = [4, 2, 2][: len(date_parts)]
    if not 1 <= len(date_parts) <= 3 or any(len(p) != w or not p.isdigit() for p, w in zip(date_parts, widths)):
        return None
    if time_text is not None and len(date_parts) != 3:
        return None
    year, month, day = (int(p) for p in date_parts + ["1"] * (3 - len(date_parts)))
    hour = minute = second = micro = 0
    if time_text is not None:
        clock, _, fraction = time_text.partition(".")
        pieces = clock.split(":")
        if "." in time_text and len(pieces) != 3:
            return None
        if not 2 <= len(pieces) <= 3 or any(len(p) != 2 or not p.isdigit() for p in pieces):
            return None
        if "." in time_text and not (1 <= len(fraction) <= 6 and fraction.isdigit()):
            return None
        hour, minute = int(pieces[0]), int(pieces[1])
        second = int(pieces[2]) if len(pieces) == 3 else 0
        micro = int(fraction.ljust(6, "0")) if fraction else 0
    if year < 1:
        raise OverflowError("year outside Python's range")
    try:
        local = dt.datetime(year, month, day, hour, minute, second, micro)
    except ValueError:
        return None
    return local - offset


@pytest.fixture(scope="module", params=FOLDERS)
def lenient_run(request, spark):
    folder = request.param
    return folder, flows.bronze_ingest(spark, data_dir(folder)), flows.quarantine_ingest(spark, data_dir(folder))


def test_lenient_routes_blank_payloads_only(lenient_run):
    folder, bronze, quarantine = lenient_run
    messages = python_messages(folder)
    assert [f.name for f in bronze.schema.fields] == BRONZE.fieldNames()
    assert [f.name for f in quarantine.schema.fields] == QUARANTINE.fieldNames()
    want_bronze = sorted(key(m) for m in messages if not blank(m["value"]))
    want_quarantine = sorted(key(m) for m in messages if blank(m["value"]))
    assert sorted(key(r) for r in bronze.select("topic", "partition", "offset").collect()) == want_bronze
    rows = quarantine.select("topic", "partition", "offset", "_corrupt").collect()
    assert sorted(key(r) for r in rows) == want_quarantine
    text = {key(m): decoded(m["value"]) for m in messages}
    assert all(r["_corrupt"] == text[key(r)] for r in rows)


def test_bronze_fields_match_python_json(lenient_run):
    folder, bronze, _ = lenient_run
    got = {key(r): r for r in bronze.collect()}
    checked = 0
    for m in python_messages(folder):
        if blank(m["value"]):
            continue
        row = got[key(m)]
        assert row["ingested_at"] is not None
        assert row["p_date"] == row["ingested_at"].date()
        assert row["kafka_timestamp"] == m["timestamp"].replace(tzinfo=None)
        try:
            payload = json.loads(m["value"].decode("utf-8"))
        except ValueError:
            continue
        if not isinstance(payload, dict):
            continue
        for name in ("order_id", "customer_id", "country"):
            if isinstance(payload.get(name), str):
                assert row[name] == payload[name], (key(m), name)
        total = payload.get("total_amount")
        if isinstance(total, float) and total == total:
            assert row["total_amount"] == total
        ts = payload.get("ts")
        if isinstance(ts, str):
            try:
                assert row["ts"] == python_event_time(ts), (key(m), ts)
            except OverflowError:
                pass
        checked += 1
    assert checked > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_event_time_matches_python_reading(spark, folder):
    rows = batch.parse_event_time(spark, data_dir(folder)).collect()
    assert rows
    compared = 0
    for r in rows:
        try:
            want = python_event_time(r["ts_text"])
        except OverflowError:
            continue
        assert r["ts"] == want, r["ts_text"]
        compared += 1
    assert compared > 0


def test_event_time_edge_cases(spark):
    # Made-up timestamp texts covering each accepted form and each way to fail.
    texts = [
        "2024", "2024-05", "2024-05-01", "2024-05-01T10:30", "2024-05-01 10:30:15", "2024-05-01T10:30:15.1",
        "2024-05-01T10:30:15.123456Z", "2024-05-01T10:30:15+05:30", "2024-05-01T10:30:15-23:59",
        " 2024-05-01T10:30:15Z ", "\t2024-05-01\n", "2024-02-29T23:59:59.999999-00:00",
        "2024-05-01T24:00", "2024-05-01T10:60", "2024-05-01T10:30:60", "2024-13-01", "2024-02-30",
        "2024/05/01", "2024-05-01X10:30", "yesterday", "", "2024-05-01T10:30:15.1234567", "2024-5-1",
        "2024-05-01T10:30:15,5", "2024-05-01T10:30:15+0530", "2024Z", "2024-05-01Z", "2024-05-01T10:30:15+24:00",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", ingest.parse_event_time(F.col("t")).alias("ts")).collect()
    for r in got:
        assert r["ts"] == python_event_time(r["t"]), repr(r["t"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_strict_policy_partitions_the_messages(spark, folder):
    path = data_dir(folder)
    strict = flows.strict_ingest(spark, path)
    rejected = flows.strict_quarantine(spark, path)
    assert [f.name for f in rejected.schema.fields] == STRICT_QUARANTINE.fieldNames()
    all_keys = sorted(key(m) for m in python_messages(folder))
    accepted_keys = [key(r) for r in strict.select("topic", "partition", "offset").collect()]
    rejected_rows = rejected.select("topic", "partition", "offset", "reject_reason", "_corrupt").collect()
    assert sorted(accepted_keys + [key(r) for r in rejected_rows]) == all_keys
    assert {r["reject_reason"] for r in rejected_rows} <= set(ingest.STRICT_REASONS)
    for r in rejected_rows:
        if r["reject_reason"] == ingest.BAD_TIMESTAMP:
            payload = json.loads(r["_corrupt"])
            assert python_event_time(payload["ts"]) is None
    lenient = {key(r) for r in flows.bronze_ingest(spark, path).select("topic", "partition", "offset").collect()}
    assert set(accepted_keys) <= lenient

    counts = {(r["policy"], r["reject_reason"]): r["messages"] for r in batch.message_route_counts(spark, path).collect()}
    assert counts.get(("strict", None), 0) == len(accepted_keys)
    assert counts.get(("lenient", None), 0) == len(lenient)
    for reason in ingest.STRICT_REASONS:
        assert counts.get(("strict", reason), 0) == sum(r["reject_reason"] == reason for r in rejected_rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_envelope_projection_decodes_text(spark, folder):
    got = {key(r): r for r in batch.envelope_project(spark, data_dir(folder)).collect()}
    for m in python_messages(folder):
        r = got[key(m)]
        assert r["kafka_timestamp"] == m["timestamp"].replace(tzinfo=None)
        for raw, text in ((m["key"], r["kafka_key"]), (m["value"], r["json_value"])):
            if raw is None:
                assert text is None
            else:
                try:
                    assert text == raw.decode("utf-8")
                except UnicodeDecodeError:
                    assert "�" in text


@pytest.mark.parametrize("folder", FOLDERS)
def test_file_layout_laws(spark, folder):
    path = data_dir(folder)
    layout = flows.bronze_file_layout(spark, path).collect()
    bronze = flows.bronze_ingest(spark, path)
    per_date = {r["p_date"]: r["count"] for r in bronze.groupBy("p_date").count().collect()}
    assert all(1 <= r["file_rows"] <= 50_000 for r in layout)
    assert sum(r["file_rows"] for r in layout) == sum(per_date.values())
    for date, rows in per_date.items():
        files = [r["file_rows"] for r in layout if r["p_date"] == date]
        assert sum(files) == rows
        assert len(files) <= 1 + rows // 50_000


def test_complete_utc_times_take_the_short_way(spark, monkeypatch):
    monkeypatch.setattr(event_time, "_instant_from_groups", lambda parts: F.raise_error(F.lit("taken apart")).cast("timestamp"))
    texts = ["2026-01-02T03:04:05+00:00", "2026-01-02 03:04:05.25Z"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    read = df.select(F.unix_micros(event_time.parse_event_time(F.col("text")))).collect()
    assert [r[0] for r in read] == [1_767_323_045_000_000, 1_767_323_045_250_000]
