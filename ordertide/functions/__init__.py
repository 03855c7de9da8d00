"""Column expressions: decoding, JSON parsing, event-time parsing, money and encoding.

Each function returns a built-in Spark ``Column`` expression, so it runs in
the JVM inside whole-stage code generation and applies to a whole table or
stream at once.
"""

from ordertide.functions.text import decode_utf8, is_blank
from ordertide.functions.payload import holds_object, parse_order_json, malformed_flag
from ordertide.functions.event_time import parse_event_time, utc_date, format_event_time
from ordertide.functions.money import round_money, cents_decimal, items_total, money_double
from ordertide.functions.encode import encode_order_json, encode_message_key

__all__ = [
    "decode_utf8",
    "is_blank",
    "holds_object",
    "parse_order_json",
    "malformed_flag",
    "parse_event_time",
    "utc_date",
    "format_event_time",
    "round_money",
    "cents_decimal",
    "items_total",
    "money_double",
    "encode_order_json",
    "encode_message_key",
]
