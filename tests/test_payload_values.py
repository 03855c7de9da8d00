"""How single payload values are read: types, repeated names, digits and any text in strings."""

import math

import pytest
from pyspark.sql import functions as F

from ordertide.functions import malformed_flag, parse_order_json
from ordertide.functions.payload import _exact_order
from support import data_dir

# Made-up payloads: (payload, fields that are not null, whether a value has the wrong type).
CASES = [
    # A string may hold any text, also what looks like other fields.
    ("""{"order_id":"see 'total_amount': 'NaN' here","total_amount":5}""", {"order_id": "see 'total_amount': 'NaN' here", "total_amount": 5.0}, False),
    ("""{"order_id":"\\"total_amount\\": \\"NaN\\" 1.50","total_amount":"x"}""", {"order_id": '"total_amount": "NaN" 1.50'}, True),
    ("""{'order_id':'it\\'s "x": 2.50','total_amount':'7'}""", {"order_id": 'it\'s "x": 2.50'}, True),
    ("""{"order_id":"a\\u0001\\nb","total_amount":"7"} it's 1""", {"order_id": "a\x01\nb"}, True),
    # A repeated name takes its last value, which alone is judged.
    ("""{"total_amount":3,"total_amount":"x"}""", {}, True),
    ("""{"total_amount":"x","total_amount":3}""", {"total_amount": 3.0}, False),
    ("""{"total_amount":"x","total_amount":null}""", {}, False),
    ("""{"items":[{"qty":1}],"items":"x"}""", {}, True),
    ("""{"items":"x","items":[{"qty":"one","qty":1}]}""", {"items": [{"qty": 1}]}, False),
    # A number in a text field keeps its digits; text never is a number.
    ("""{"order_id":1.10,"country":1e3,"ts":-0,"customer_id":12}""", {"order_id": "1.10", "country": "1e3", "ts": "-0", "customer_id": "12"}, False),
    ("""{"items":[{"product_id":2.50,"qty":2}, null]}""", {"items": [{"product_id": "2.50", "qty": 2}, None]}, False),
    ("""{"country":{"a":1.10,"b":"c"},"total_amount":"1"}""", {"country": '{"a":1.10,"b":"c"}'}, True),
    ("""{"total_amount":NaN}""", {"total_amount": math.nan}, False),
    ("""{"total_amount":"NaN"}""", {}, True),
    ("""{"items":[{"unit_price":"Infinity","qty":1}]}""", {"items": [{"qty": 1}]}, True),
    ("""{"items":[{"qty":2.0,"unit_price":1},{"qty":3000000000}]}""", {"items": [{"unit_price": 1.0}, {}]}, True),
    # What is no complete object has no fields.
    ("""{"order_id":"a","items":[{"product_id":""", {}, True),
    ("""{"order_id":"a","total_amount":01}""", {}, True),
    ("""[{"order_id":"a"}]""", {}, True),
]


def known(value):
    """A value without its null fields; NaN as text, so that it equals itself."""
    if hasattr(value, "asDict"):
        return {k: known(v) for k, v in value.asDict().items() if v is not None}
    if isinstance(value, dict):
        return {k: known(v) for k, v in value.items()}
    if isinstance(value, list):
        return [known(v) for v in value]
    return "nan" if value != value else value


def test_values(spark):
    table = spark.createDataFrame([(k, text) for k, (text, _, _) in enumerate(CASES)], "k int, text string")
    order = parse_order_json(F.col("text"))
    rows = table.select("k", order.alias("order")).select("k", "order.*", malformed_flag(F.col("order")).alias("wrong")).orderBy("k").collect()
    for row, (text, fields, wrong) in zip(rows, CASES, strict=True):
        found = {n: known(row[n]) for n in ("order_id", "customer_id", "ts", "items", "total_amount", "country") if row[n] is not None}
        assert (found, row["wrong"]) == ({n: known(v) for n, v in fields.items()}, wrong), text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_both_readings_agree(spark, folder):
    """Reading every message value by value gives what the quick reading gives."""
    texts = spark.read.parquet(f"{data_dir(folder)}/order_messages.parquet").select(F.col("value").cast("string").alias("text"))
    texts = texts.filter(F.trim("text") != "").filter(~F.col("text").rlike(r"^\s*$")).repartition(8)
    both = texts.select("text", parse_order_json(F.col("text")).alias("quick"), _exact_order(F.col("text")).alias("exact"))
    assert both.count() > 0
    assert both.filter("not (quick <=> exact)").limit(3).collect() == []
