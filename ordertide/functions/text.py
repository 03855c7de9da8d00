"""Text decoding of message bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(col: Column) -> Column:
    """Decode UTF-8 bytes to text, replacing each invalid sequence with U+FFFD.

    A plain cast keeps the raw bytes; ``make_valid_utf8`` then repairs them
    without raising, so one bad message cannot stop a stream. NULL stays NULL.
    """
    return F.make_valid_utf8(col.cast("string"))


def is_blank(text: Column) -> Column:
    """True when the text is NULL, empty or only space, tab, CR and LF.

    The pattern ends with ``\\z``: ``$`` would also match before a last line
    separator such as U+2028.
    """
    return text.isNull() | text.rlike(r"^[ \t\r\n]*\z")
