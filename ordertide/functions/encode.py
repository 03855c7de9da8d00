"""Serialisation of orders into keyed JSON messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertide.functions.event_time import format_event_time


def encode_order_json(
    order_id: Column,
    customer_id: Column,
    ts: Column,
    items: Column,
    total_amount: Column,
    country: Column,
) -> Column:
    """The order as UTF-8 JSON bytes with all six fields, NULLs written as null.

    ``ts`` is an instant, rendered at whole seconds in UTC.
    """
    order = F.struct(
        order_id.alias("order_id"),
        customer_id.alias("customer_id"),
        format_event_time(ts).alias("ts"),
        items.alias("items"),
        total_amount.alias("total_amount"),
        country.alias("country"),
    )
    return F.to_json(order, {"ignoreNullFields": "false"}).cast("binary")


def encode_message_key(customer_id: Column) -> Column:
    """The customer id as UTF-8 key bytes; NULL stays NULL."""
    return customer_id.cast("binary")
