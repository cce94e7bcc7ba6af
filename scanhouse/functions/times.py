"""Timestamp parsing and date/time arithmetic.

Timestamps are timezone-naive UTC values. Nothing here depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

# YYYY-MM-DDTHH:MM:SS, an optional fraction, and an optional Z, +HH:MM or -HH:MM.
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"


def parse_event_time(text: Column) -> Column:
    """Parse ISO-8601 ``text`` to a UTC timestamp, or null if invalid. Values without an offset are treated as UTC."""
    sign = F.substring(text, -6, 1)
    minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(
        text, -2, 2
    ).try_cast("int")
    offset = F.make_dt_interval(mins=F.when(sign == "-", -minutes).otherwise(minutes))
    local_time = F.left(text, F.length(text) - 6).try_cast("timestamp_ntz")
    # An offset can push the year outside 1 to 9999 only on the first and last day of that range.
    is_out_of_range = text.substr(1, 4).isin("0001", "9999") & ~F.year(
        local_time - offset
    ).between(1, 9999)
    shifted = F.when(~is_out_of_range, local_time - offset)
    utc_time = F.when(sign.isin("+", "-"), shifted).otherwise(
        text.try_cast("timestamp_ntz")
    )
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), utc_time)


def hours_between(start: Column, end: Column) -> Column:
    """Return fractional hours from ``start`` to ``end``; negative if ``end`` is earlier."""
    return micros_between(start, end) / HOUR


def micros_between(start: Column, end: Column) -> Column:
    """Return whole microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * SECOND).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Microseconds since 1970-01-01T00:00:00."""
    return micros_between(_epoch(), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return _epoch() + F.expr("INTERVAL '0.000001' SECOND") * micros


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.date_sub(day, F.weekday(day))


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Build the date dimension columns. Uses the ISO week number but the calendar year."""
    return {
        "week_of_year": F.weekofyear(day),
        "month": F.month(day),
        "year": F.year(day),
        "is_weekend": F.weekday(day) >= 5,
    }
