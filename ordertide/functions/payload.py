"""Parsing of the JSON order payload against the fixed schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertide.schemas import CORRUPT_FIELD, ORDER_PAYLOAD, ORDER_PAYLOAD_CHECKED

# Spark's JSON reader accepts single quotes and the bare NaN token by default;
# the options are spelled out because the payload format depends on them.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "true",
}

_ITEM_FIELDS = {f.name: f.dataType.simpleString() for f in ORDER_PAYLOAD["items"].dataType.elementType}
_ORDER_FIELDS = {f.name: f.dataType.simpleString() for f in ORDER_PAYLOAD if f.name != "items"}

# Quoted JSON strings without their quotes. Possessive repeats keep long ones linear and off the stack.
_DOUBLE, _SINGLE = r'[^"\\]*+(?:\\.[^"\\]*+)*+', r"[^'\\]*+(?:\\.[^'\\]*+)*+"
_STRING = f"""(?:"{_DOUBLE}"|'{_SINGLE}')"""
# Each match starts where the last one ended, so quotes inside a string are never taken for its bounds.
_STRING_VALUE = rf"""(?s)\G((?:[^"']++|{_STRING}\s*+:)*+)(["'])((?<="){_DOUBLE}"|(?<='){_SINGLE}')"""
_BARE_NUMBER = rf"""(?s)\G((?:[^"'0-9+\-NI]++|{_STRING})*+)([0-9+\-NI][0-9A-Za-z.+\-]*+)"""

_MARK_LENGTH = 34  # of "m", a payload's hash and the letter of its kind

# How the reader writes a number that it found in a text field, where that may differ from the payload.
_REWRITTEN_NUMBER = r'^(?:-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?|0|"NaN"|"-?Infinity")$'


def _unusual(order: Column) -> Column:
    """Whether Spark's reader may have read a payload otherwise than ``parse_order_json`` promises."""

    def special(number: Column) -> Column:
        return F.isnan(number) | (F.abs(number) == float("inf"))

    def rewritten(text: Column) -> Column:
        return text.rlike(_REWRITTEN_NUMBER)

    unusual = order[CORRUPT_FIELD].isNotNull() | special(order["total_amount"])
    for name in ("order_id", "customer_id", "ts", "country"):
        unusual = unusual | F.coalesce(rewritten(order[name]), F.lit(False))
    item = lambda x: F.coalesce(special(x["unit_price"]), F.lit(False)) | rewritten(x["product_id"]) | rewritten(x["category"])
    return F.coalesce(unusual, F.lit(False)) | F.coalesce(F.exists(order["items"], item), F.lit(False))


def _bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _texts(names) -> str:
    """The schema of a struct with these fields, all text."""
    return "struct<" + ",".join(f"{name}:string" for name in names) + ">"


def _named(**fields: Column) -> Column:
    return F.named_struct(*[part for name, value in fields.items() for part in (F.lit(name), value)])


def holds_object(text: Column) -> Column:
    """Whether ``parse_order_json`` finds a JSON object in a text; false for NULL and blank ones."""
    # Text fields take any value, so here the reader flags only what is not one JSON object.
    read = F.from_json(text, _texts(["order_id", CORRUPT_FIELD]), _JSON_OPTIONS)
    return read.isNotNull() & read[CORRUPT_FIELD].isNull()


def _exact_order(text: Column) -> Column:
    """The order of a payload, its values read as text first and judged by how they were written.

    In a copy of the text every string and number value gets a mark that can't
    be part of the payload, as it holds the payload's own hash. Read as text,
    the last value of each name then still tells its type and its digits.
    """
    mark = F.concat(F.lit("m"), F.md5(text.cast("binary")))
    marks = _named(string=F.concat(mark, F.lit("s")), number=F.concat(mark, F.lit("n")))
    return _bound(marks, lambda m: _marked_order(text, m["string"], m["number"]))


def _marked_order(text: Column, string: Column, number: Column) -> Column:
    marked = F.regexp_replace(text, F.lit(_STRING_VALUE), F.concat(F.lit("$1$2"), string, F.lit("$3")))
    marked = F.regexp_replace(marked, F.lit(_BARE_NUMBER), F.concat(F.lit('$1"'), number, F.lit('$2"')))
    any_mark = F.concat(string, F.lit('|"?'), number, F.lit('([^"]*)"?'))

    def typed(value: Column, kind: str) -> Column:
        if kind == "string":
            return F.regexp_replace(value, any_mark, F.lit("$1"))
        written = F.when(F.startswith(value, number), F.substr(value, F.lit(_MARK_LENGTH + 1)))
        return F.when(written.rlike("^-?[0-9]+$"), written.try_cast(kind)) if kind == "int" else written.try_cast(kind)

    def fields(read: Column, kinds: dict[str, str]) -> dict[str, Column]:
        return {name: typed(read[name], kind) for name, kind in kinds.items()}

    def item(value: Column) -> Column:
        """One item from its JSON text, and whether it fits its type and the types of its fields."""
        read = F.from_json(F.when(F.startswith(value, F.lit("{")), value), _texts(_ITEM_FIELDS), _JSON_OPTIONS)
        item = _bound(read, lambda x: F.when(x.isNotNull(), _named(item=_named(**fields(x, _ITEM_FIELDS)), qty=x["qty"], price=x["unit_price"])))
        return _bound(item, lambda x: _named(
            item=x["item"],
            alien=x.isNull() & value.isNotNull(),
            wrong=(x["qty"].isNotNull() & x["item"]["qty"].isNull()) | (x["price"].isNotNull() & x["item"]["unit_price"].isNull()),
        ))

    def order(read: Column) -> Column:
        listed = F.from_json(F.when(F.startswith(read["items"], F.lit("[")), read["items"]), "array<string>", _JSON_OPTIONS)
        return _bound(F.transform(listed, item), lambda found: _named(
            **fields(read, _ORDER_FIELDS),
            items=F.when(~F.exists(found, lambda x: x["alien"]), F.transform(found, lambda x: x["item"])),
            wrong=F.exists(found, lambda x: x["wrong"]),
            stated_items=read["items"],
            stated_total=read["total_amount"],
        ))

    def checked(order: Column) -> Column:
        wrong = F.coalesce(order["wrong"], F.lit(False)) | (order["stated_items"].isNotNull() & order["items"].isNull())
        wrong = wrong | (order["stated_total"].isNotNull() & order["total_amount"].isNull())
        return _named(**{f.name: order[f.name] for f in ORDER_PAYLOAD}, **{CORRUPT_FIELD: F.when(wrong, text)})

    nothing = _named(**{f.name: F.lit(None).cast(f.dataType) for f in ORDER_PAYLOAD}, **{CORRUPT_FIELD: text})
    read = F.from_json(marked, _texts(ORDER_PAYLOAD.fieldNames()), _JSON_OPTIONS)
    return F.when(~holds_object(text), nothing).otherwise(_bound(_bound(read, order), checked))


def parse_order_json(text: Column) -> Column:
    """Parse payload text into the order struct plus a corrupt-record field.

    NULL or blank text gives a NULL struct. Text that is not one JSON object
    gives a struct of NULL fields. A name given twice has its last value. A
    field whose value does not fit its type is NULL while the others are kept,
    and the corrupt field is then set, which is how type errors are detected.
    The bare token NaN is a number, quoted text never is, and a number in a
    text field is its text as sent.

    Spark's JSON reader gives nearly all payloads so by itself. The few that it
    may read otherwise are read a second time, value by value.
    """
    parsed = F.from_json(text, ORDER_PAYLOAD_CHECKED, _JSON_OPTIONS)
    return _bound(parsed, lambda order: F.when(_unusual(order), _exact_order(text)).otherwise(order))


def malformed_flag(parsed: Column) -> Column:
    """True when the parser flagged a syntax or type error in the payload."""
    return parsed.getField(CORRUPT_FIELD).isNotNull()
