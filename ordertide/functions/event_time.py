"""Event-time parsing and rendering, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 forms producers send: a year, year-month or date, optionally a
# time (T or space, HH:mm[:ss[.ffffff]]) with an optional Z or +-HH:mm zone.
# \z is the very end of the text; $ would let a last line separator through.
_ISO_PATTERN = (
    r"^\s*(\d{4})(?:-(\d{2})(?:-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?)?)?\s*\z"
)

# The complete form in UTC, which nearly all producers send; Spark's own cast reads it alike.
_USUAL_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|\+00:00)\z"

# The eight groups above, joined by commas in one pass of the pattern.
_GROUPS = ",".join(f"${i}" for i in range(1, 9))


def _instant_from_groups(parts: Column) -> Column:
    """The UTC instant named by the eight pattern groups ('' for a group not present)."""

    def part(i: int) -> Column:
        return F.when(parts[i] != "", parts[i])

    year = part(0).try_cast("int")
    month = F.coalesce(part(1).try_cast("int"), F.lit(1))
    day = F.coalesce(part(2).try_cast("int"), F.lit(1))
    hour = F.coalesce(part(3).try_cast("int"), F.lit(0))
    minute = F.coalesce(part(4).try_cast("int"), F.lit(0))
    whole_sec = F.coalesce(part(5), F.lit("00"))
    fraction = F.coalesce(part(6), F.lit("0"))
    seconds = F.concat(whole_sec, F.lit("."), fraction).try_cast("decimal(8,6)")
    zone = part(7)
    zone_hours = F.substring(zone, 2, 2).try_cast("int")
    zone_mins = F.substring(zone, 5, 2).try_cast("int")
    is_utc = zone.isNull() | (zone == "Z")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    zone_minutes = F.when(is_utc, F.lit(0)).otherwise(sign * (zone_hours * 60 + zone_mins))
    fields_ok = (
        (hour <= 23)
        & (minute <= 59)
        & (whole_sec.try_cast("int") <= 59)
        & (is_utc | ((zone_hours <= 23) & (zone_mins <= 59)))
    )
    local = F.try_make_timestamp(year, month, day, hour, minute, seconds, F.lit("UTC"))
    instant = F.timestamp_micros(F.unix_micros(local) - zone_minutes.cast("bigint") * F.lit(60_000_000))
    return F.when(fields_ok, instant)


def parse_event_time(text: Column) -> Column:
    """Read ISO-8601 text as a UTC instant; anything unreadable gives NULL.

    Missing parts mean the start of the period, no zone means UTC, and an
    offset shifts the time to UTC. Impossible dates (30 February), hours past
    23, minutes or seconds past 59 give NULL and never raise.

    Complete UTC times are cast, which is several times quicker. For any other
    text the pattern runs twice: once to test it and once to cut it into its
    groups. The groups are bound once through a one-element
    ``transform``; referring to them directly would repeat the split inside
    every branch of the conditionals, which Spark does not de-duplicate.
    """
    parts = F.split(F.regexp_replace(text, _ISO_PATTERN, _GROUPS), ",")
    usual = F.when(text.rlike(_USUAL_PATTERN), text.try_cast("timestamp"))
    return F.coalesce(usual, F.when(text.rlike(_ISO_PATTERN), F.transform(F.array(parts), _instant_from_groups)[0]))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def format_event_time(ts: Column) -> Column:
    """Render an instant cut to whole seconds as yyyy-MM-ddTHH:mm:ss+00:00 in UTC.

    The UTC wall time is counted up from 1970 without a time zone, so an hour
    that the session's zone has twice or not at all comes out right.
    """
    zero = F.lit(0)
    since = F.make_dt_interval(zero, zero, zero, F.unix_seconds(ts).cast("decimal(18,6)"))
    utc_wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since
    return F.concat(F.translate(utc_wall.cast("string"), " ", "T"), F.lit("+00:00"))
