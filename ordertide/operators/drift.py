"""What producers really send: every field and value type in the payloads.

The ingest reads payloads against a fixed schema. Fields that it doesn't
declare are dropped and values of the wrong type become null, both without a
word. This survey shows them, with how often and since when they are sent.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from ordertide.functions import holds_object
from ordertide.operators.ingest import envelope_project
from ordertide.schemas import ORDER_PAYLOAD

#: Fields counted at a time in a task, before their counts are handed on.
HELD_FIELDS = 100_000

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
# Quoted strings, and the infinities that Spark's reader takes for numbers.
_LENIENT = re.compile(r""""(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+'|[+-]?(?:Infinity|INF)""", re.DOTALL)
# The digits of a number don't matter here, and some are too long for Python.
_READER = json.JSONDecoder(parse_int=float, parse_float=float)


def _strict(token: re.Match) -> str:
    """A token as strict JSON has it."""
    text = token[0]
    if text[0] not in "\"'":
        return "NaN"
    inner = re.sub(r"""\\.|\"""", lambda m: {"\\'": "'", '"': '\\"'}.get(m[0], m[0]), text[1:-1], flags=re.DOTALL)
    return f'"{inner}"'


def read_object(text: str) -> dict:
    """The first JSON object of a text, by the rules of the ingest: single quotes pass, the last value of a name counts."""
    text = text.lstrip(" \t\r\n")
    try:
        return _READER.raw_decode(text)[0]
    except ValueError:
        return _READER.raw_decode(_LENIENT.sub(_strict, text))[0]


def fields_of(order: dict) -> set[tuple[str, str]]:
    """Path and type of every value in an object, at any depth."""
    found, open_values = set(), [(name, value) for name, value in order.items()]
    while open_values:
        path, value = open_values.pop()
        found.add((path, _TYPES.get(type(value), "number")))
        if isinstance(value, dict):
            open_values += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", inner) for inner in value]
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, str], list[int]] = {}

    def flush() -> pa.RecordBatch:
        # A name may hold half a surrogate pair, which UTF-8 can't; like Spark, write a question mark.
        columns = [[path.encode("utf-8", "replace").decode() for path, _ in counts], [kind for _, kind in counts], *zip(*counts.values())]
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["path", "json_type", "messages", "first", "last"])

    for batch in batches:
        for text, time in zip(batch.column("json_value").to_pylist(), batch.column("time").to_pylist()):
            for field in fields_of(read_object(text)):
                n, first, last = counts.get(field, (0, time, time))
                counts[field] = [n + 1, min(first, time), max(last, time)]
            if len(counts) > HELD_FIELDS:
                yield flush()
    if counts:
        yield flush()


def declared_paths(kind: DataType = ORDER_PAYLOAD, path: str = "") -> list[str]:
    """The paths that a schema has, written as in the survey."""
    if isinstance(kind, ArrayType):
        return [f"{path}[]", *declared_paths(kind.elementType, f"{path}[]")]
    if not isinstance(kind, StructType):
        return []
    names = [(f"{path}.{f.name}" if path else f.name, f.dataType) for f in kind]
    return [p for name, inner in names for p in (name, *declared_paths(inner, name))]


def payload_fields_sent(envelopes: DataFrame) -> DataFrame:
    """Every path and JSON type in the payloads that hold an object.

    ``messages`` counts the messages with such a value, ``first_seen`` and
    ``last_seen`` are the earliest and latest of their times. Names inside an
    object follow after a dot, array elements are written ``[]``. Each task
    counts its own messages, so only one row for each field leaves it.
    """
    texts = envelope_project(envelopes).filter(holds_object(F.col("json_value")))
    rows = texts.select("json_value", F.unix_micros("kafka_timestamp").alias("time"))
    counts = rows.mapInArrow(_count_fields, "path string, json_type string, messages long, first long, last long")
    return counts.groupBy("path", "json_type").agg(
        F.col("path").isin(declared_paths()).alias("declared"),
        F.sum("messages").alias("messages"),
        F.timestamp_micros(F.min("first")).alias("first_seen"),
        F.timestamp_micros(F.max("last")).alias("last_seen"),
    )
