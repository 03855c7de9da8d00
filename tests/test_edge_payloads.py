"""Routing of unusual payloads under the lenient and the strict policy."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordertide.operators import ingest
from ordertide.schemas import ENVELOPE

GOOD_ITEM = '{"product_id": "P1", "qty": 2, "unit_price": 3.5, "category": "toys"}'


def order(ts='"2024-05-01T10:00:00+00:00"', items=f"[{GOOD_ITEM}]", total="7.0", extra=""):
    return (
        '{"order_id": "o-1", "customer_id": "c-1", "ts": %s, "items": %s, "total_amount": %s, "country": "DE"%s}'
        % (ts, items, total, extra)
    )


# Made-up payloads, one per case: (payload, lenient outcome, strict outcome); None means accepted.
CASES = {
    "null": (None, "empty_payload", "empty_payload"),
    "empty": ("", "empty_payload", "empty_payload"),
    "spaces": ("  \t\r\n", "empty_payload", "empty_payload"),
    "plain_text": ("hello there", None, "malformed_payload"),
    "truncated": (order()[:40], None, "malformed_payload"),
    "json_null": ("null", None, "malformed_payload"),
    "json_number": ("42", None, "malformed_payload"),
    "json_array": ("[]", None, "malformed_payload"),
    "array_of_objects": (f"[{order()}]", None, "malformed_payload"),
    "string_in_double": (order(total='"7.5"'), None, "malformed_payload"),
    "word_in_int": (order(items='[{"product_id": "P1", "qty": "two", "unit_price": 3.5, "category": "t"}]'), None, "malformed_payload"),
    "big_int": (order(items='[{"product_id": "P1", "qty": 3000000000, "unit_price": 3.5, "category": "t"}]'), None, "malformed_payload"),
    "item_not_object": (order(items="[42]"), None, "malformed_payload"),
    "items_not_array": (order(items='"P1"'), None, "malformed_payload"),
    # A number in the text field ts is read as its text, which is no readable time.
    "ts_number": (order(ts="20240501"), None, "bad_timestamp"),
    "ts_word": (order(ts='"soon"'), None, "bad_timestamp"),
    "ts_30_february": (order(ts='"2024-02-30"'), None, "bad_timestamp"),
    "ts_zulu": (order(ts='"2024-05-01T10:00:00Z"'), None, None),
    "ts_offset": (order(ts='"2024-05-01T12:00:00+02:00"'), None, None),
    "ts_no_zone": (order(ts='"2024-05-01T10:00:00"'), None, None),
    "ts_year": (order(ts='"2024"'), None, None),
    "ts_null": (order(ts="null"), None, None),
    "empty_object": ("{}", None, None),
    "wrong_case_keys": ('{"ORDER_ID": "o-1"}', None, None),
    "no_items": (order(items="[]"), None, None),
    "null_item": (order(items="[null]"), None, None),
    "nan_total": (order(total="NaN"), None, None),
    "int_in_double": (order(total="7"), None, None),
    "undeclared_field": (order(extra=', "coupon": "X"'), None, None),
    "repeated_key": (order(extra=', "country": "FR"'), None, None),
    "single_quotes": ("{'order_id': 'o-1', 'customer_id': 'c-1'}", None, None),
    "second_object": (order() + ' {"order_id": "o-2"}', None, None),
}


@pytest.fixture(scope="module")
def envelopes(spark):
    rows = [
        (None, None if p is None else p.encode("utf-8"), "orders.v1", 0, i, dt.datetime(2026, 1, 1))
        for i, (p, _, _) in enumerate(CASES.values())
    ]
    return spark.createDataFrame(rows, ENVELOPE)


@pytest.mark.parametrize("policy", ingest.POLICIES)
def test_routing(spark, envelopes, policy):
    clock = F.lit(dt.datetime(2026, 1, 2, 3, 4, 5)).cast("timestamp")
    accepted, rejected = ingest.route(envelopes, policy, clock)
    got = {r["offset"]: None for r in accepted.select("offset").collect()}
    if policy == ingest.STRICT:
        got.update({r["offset"]: r["reject_reason"] for r in rejected.select("offset", "reject_reason").collect()})
    else:
        got.update({r["offset"]: "empty_payload" for r in rejected.select("offset").collect()})
    column = 1 if policy == ingest.LENIENT else 2
    want = {i: case[column] for i, case in enumerate(CASES.values())}
    names = list(CASES)
    assert {names[i]: v for i, v in got.items()} == {names[i]: v for i, v in want.items()}


def test_accepted_values(spark, envelopes):
    rows = {r["offset"]: r for r in ingest.route(envelopes, ingest.LENIENT)[0].collect()}
    by_name = {name: rows.get(i) for i, name in enumerate(CASES)}
    assert by_name["ts_offset"]["ts"] == dt.datetime(2024, 5, 1, 10, 0, 0)
    assert by_name["ts_no_zone"]["ts"] == dt.datetime(2024, 5, 1, 10, 0, 0)
    assert by_name["ts_year"]["ts"] == dt.datetime(2024, 1, 1)
    assert by_name["repeated_key"]["country"] == "FR"
    assert by_name["int_in_double"]["total_amount"] == 7.0
    assert by_name["second_object"]["order_id"] == "o-1"
    assert by_name["single_quotes"]["customer_id"] == "c-1"
    assert by_name["no_items"]["items"] == [] and by_name["null_item"]["items"] == [None]
    assert by_name["plain_text"]["order_id"] is None and by_name["json_array"]["items"] is None
    assert by_name["string_in_double"]["total_amount"] is None
    assert by_name["string_in_double"]["order_id"] == "o-1"
    nan = by_name["nan_total"]["total_amount"]
    assert nan != nan
