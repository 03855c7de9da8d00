"""Decode, parse, stamp and route order messages.

The same functions serve a batch DataFrame and a streaming one. A message is
parsed once (the parse sits behind a one-element ``explode``, so the router's
filters cannot be pushed below it and re-run the JSON parser), then it is
either accepted into bronze or rejected into a quarantine with its text.

Policies:
  * ``lenient`` - only a NULL or blank payload is rejected (``empty_payload``);
    broken JSON lands in bronze as an order with NULL fields.
  * ``strict`` - additionally rejects ``malformed_payload`` (not one JSON
    object, or a declared field of the wrong type) and ``bad_timestamp``
    (``ts`` present but unreadable), first reason wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions import (
    decode_utf8,
    is_blank,
    malformed_flag,
    parse_event_time,
    parse_order_json,
    utc_date,
)
from ordertide.schemas import BRONZE, PAYLOAD_FIELDS, QUARANTINE, STRICT_QUARANTINE

LENIENT = "lenient"
STRICT = "strict"
POLICIES = (LENIENT, STRICT)

EMPTY_PAYLOAD = "empty_payload"
MALFORMED_PAYLOAD = "malformed_payload"
BAD_TIMESTAMP = "bad_timestamp"
STRICT_REASONS = (EMPTY_PAYLOAD, MALFORMED_PAYLOAD, BAD_TIMESTAMP)

LINEAGE_COLUMNS = ["kafka_key", "topic", "partition", "offset", "kafka_timestamp"]


def envelope_project(envelopes: DataFrame) -> DataFrame:
    """Key and value bytes decoded to text; lineage columns under the bronze names."""
    return envelopes.select(
        decode_utf8(F.col("key")).alias("kafka_key"),
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        decode_utf8(F.col("value")).alias("json_value"),
    )


def parse_payloads(projected: DataFrame) -> DataFrame:
    """Add the parsed payload struct ``payload`` to envelope_project's output.

    The one-element explode keeps a single JSON parse per message even when
    later filters and projections both read the struct.
    """
    cols = [F.col(c) for c in projected.columns]
    return projected.select(*cols, F.explode(F.array(parse_order_json(F.col("json_value")))).alias("payload"))


def payload_fields(payload: Column | None = None) -> list[Column]:
    """The six payload fields as columns, ts still text."""
    payload = F.col("payload") if payload is None else payload
    return [payload.getField(name).alias(name) for name in PAYLOAD_FIELDS]


def reject_reason(json_value: Column, payload: Column, event_ts: Column, policy: str) -> Column:
    """The first reason the policy rejects a message, NULL when accepted."""
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy!r}; expected one of {POLICIES}")
    reason = F.when(is_blank(json_value), F.lit(EMPTY_PAYLOAD))
    if policy == STRICT:
        ts_text = payload.getField("ts")
        reason = reason.when(F.coalesce(malformed_flag(payload), F.lit(False)), F.lit(MALFORMED_PAYLOAD)).when(
            ts_text.isNotNull() & event_ts.isNull(), F.lit(BAD_TIMESTAMP)
        )
    return reason


def parse_messages(envelopes: DataFrame, policy: str = STRICT, clock: Column | None = None) -> DataFrame:
    """Decode, parse and stamp messages and derive ``reject_reason`` under a policy.

    ``clock`` is the processing time; by default ``current_timestamp()``,
    which Spark fixes once per batch or micro-batch, so all rows of a batch
    share it. ``p_date`` is its UTC date.
    """
    parsed = parse_payloads(envelope_project(envelopes))
    payload = F.col("payload")
    event_ts = parse_event_time(payload.getField("ts"))
    stamped = parsed.select(
        *[F.col(c) for c in LINEAGE_COLUMNS],
        F.col("json_value"),
        payload,
        event_ts.alias("event_ts"),
        (clock if clock is not None else F.current_timestamp()).alias("ingested_at"),
    )
    return stamped.select(
        "*",
        reject_reason(F.col("json_value"), payload, F.col("event_ts"), policy).alias("reject_reason"),
        utc_date(F.col("ingested_at")).alias("p_date"),
    )


def bronze_projection() -> list[Column]:
    """The 13 bronze columns of a parsed message; the payload text is dropped."""
    payload = F.col("payload")
    return [
        *[F.col(c) for c in LINEAGE_COLUMNS],
        payload.getField("order_id").alias("order_id"),
        payload.getField("customer_id").alias("customer_id"),
        F.col("event_ts").alias("ts"),
        payload.getField("items").alias("items"),
        payload.getField("total_amount").alias("total_amount"),
        payload.getField("country").alias("country"),
        F.col("ingested_at"),
        F.col("p_date"),
    ]


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted messages as bronze rows (13 columns)."""
    return parsed.filter(F.col("reject_reason").isNull()).select(*bronze_projection())


def rejected(parsed: DataFrame, with_reason: bool = False) -> DataFrame:
    """Rejected messages with lineage, stamps and the decoded payload text as ``_corrupt``."""
    reason = [F.col("reject_reason")] if with_reason else []
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        *[F.col(c) for c in LINEAGE_COLUMNS],
        F.col("json_value").alias("_corrupt"),
        *reason,
        F.col("ingested_at"),
        F.col("p_date"),
    )


def quarantine_schema(policy: str):
    """Quarantine table schema: the strict quarantine also keeps its reason."""
    return STRICT_QUARANTINE if policy == STRICT else QUARANTINE


def quarantined(envelopes: DataFrame, policy: str = LENIENT, clock: Column | None = None) -> DataFrame:
    """The quarantine rows of a message DataFrame under a policy.

    The lenient policy rejects only NULL or blank payloads, which needs no
    JSON parse, so its quarantine reads the payload text alone; the strict
    policy's reasons come from the parse.
    """
    if policy != LENIENT:
        return rejected(parse_messages(envelopes, policy, clock), with_reason=policy == STRICT)
    stamped = envelope_project(envelopes).select(
        *[F.col(c) for c in LINEAGE_COLUMNS],
        F.col("json_value"),
        (clock if clock is not None else F.current_timestamp()).alias("ingested_at"),
    )
    return stamped.filter(is_blank(F.col("json_value"))).select(
        *[F.col(c) for c in LINEAGE_COLUMNS],
        F.col("json_value").alias("_corrupt"),
        F.col("ingested_at"),
        utc_date(F.col("ingested_at")).alias("p_date"),
    )


def route(envelopes: DataFrame, policy: str = LENIENT, clock: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(bronze rows, quarantine rows) of a message DataFrame under a policy."""
    return accepted(parse_messages(envelopes, policy, clock)), quarantined(envelopes, policy, clock)


def payload_expand(envelopes: DataFrame) -> DataFrame:
    """Each message's payload expanded into its six fields, ts kept as text."""
    parsed = parse_payloads(envelope_project(envelopes))
    return parsed.select("topic", "partition", "offset", *payload_fields())


def event_times(envelopes: DataFrame) -> DataFrame:
    """Messages with a ts text, beside the instant it names (NULL when unreadable)."""
    parsed = parse_payloads(envelope_project(envelopes))
    ts_text = F.col("payload").getField("ts")
    return parsed.filter(ts_text.isNotNull()).select(
        "topic", "partition", "offset", ts_text.alias("ts_text"), parse_event_time(ts_text).alias("ts")
    )


def route_counts(envelopes: DataFrame) -> DataFrame:
    """Messages per routing outcome under both policies, in one pass and one small shuffle."""
    parsed = parse_payloads(envelope_project(envelopes))
    payload = F.col("payload")
    event_ts = parse_event_time(payload.getField("ts"))
    outcomes = parsed.select(
        reject_reason(F.col("json_value"), payload, event_ts, LENIENT).alias("lenient"),
        reject_reason(F.col("json_value"), payload, event_ts, STRICT).alias("strict"),
    )
    pairs = outcomes.groupBy("lenient", "strict").agg(F.count(F.lit(1)).alias("n"))
    lenient = pairs.groupBy(F.col("lenient").alias("reject_reason")).agg(F.sum("n").alias("messages"))
    strict = pairs.groupBy(F.col("strict").alias("reject_reason")).agg(F.sum("n").alias("messages"))
    return lenient.select(F.lit(LENIENT).alias("policy"), "reject_reason", "messages").unionByName(
        strict.select(F.lit(STRICT).alias("policy"), "reject_reason", "messages")
    ).select("policy", "reject_reason", F.col("messages").cast("bigint"))
