"""The survey of payload fields against a plain walk over made-up messages, and against the parsed payloads."""

from datetime import datetime, timezone

from ordertide.operators.drift import payload_fields_sent
from ordertide.operators.ingest import payload_expand
from ordertide.plans import batch
from support import data_dir

# Made-up payloads: what is no object counts nowhere.
PAYLOADS = [
    '{"order_id":"a","items":[{"qty":1,"Qty":"x"},null,[2]],"note":{"by":{"nä me":true}}}',
    """{'order_id':'it\\'s "b"','total_amount':NaN,'x':-Infinity,"order_id":7} and more ' text""",
    '{"order_id":"say \\u0027x\\u0027 \\\'INF\\\'","items":[],"items":{}}',
    '{"order_id":"a"',
    "[1]",
    "  ",
    None,
    '{"deep":' + "[" * 900 + "]" * 900 + "}",
    '{"long":' + "9" * 900 + ',"\\ud800":null}',
    " {}",
]


def test_fields_and_types(spark):
    time = lambda k: datetime(2026, 1, 1 + k, tzinfo=timezone.utc)
    rows = [(None, None if p is None else bytearray(p.encode()), "t", 0, k, time(k)) for k, p in enumerate(PAYLOADS)]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    found = {(r["path"], r["json_type"]): r for r in payload_fields_sent(messages.repartition(3)).collect()}
    deep = {("deep" + "[]" * k, "array") for k in range(900)}
    assert set(found) - deep == {
        ("order_id", "string"), ("order_id", "number"), ("items", "array"), ("items", "object"), ("items[]", "object"),
        ("items[]", "null"), ("items[]", "array"), ("items[][]", "number"), ("items[].qty", "number"), ("items[].Qty", "string"),
        ("note", "object"), ("note.by", "object"), ("note.by.nä me", "boolean"), ("total_amount", "number"), ("x", "number"),
        ("long", "number"), ("?", "null"),
    }
    assert deep <= set(found)
    assert {path for (path, _), r in found.items() if r["declared"]} == {"order_id", "items", "items[]", "items[].qty", "total_amount"}
    text = found["order_id", "string"]
    assert (text["messages"], (text["last_seen"] - text["first_seen"]).days) == (2, 2)


def test_survey_agrees_with_the_parsed_payloads(spark):
    """A text field is null just where no value but null was sent."""
    for folder in ("sf0.001", "odd"):
        survey = batch.payload_schema_drift(spark, data_dir(folder)).collect()
        sent = {name: sum(r["messages"] for r in survey if r["path"] == name and r["json_type"] != "null") for name in ("order_id", "country")}
        parsed = payload_expand(spark.read.parquet(f"{data_dir(folder)}/order_messages.parquet"))
        assert sent == {name: parsed.filter(f"{name} is not null").count() for name in sent}
