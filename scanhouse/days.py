"""Helpers for selecting the batch dates a job processes."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Days = date | Iterable[date] | None


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(timezone.utc).date()


def day_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(f"the range ends on {end}, before it starts on {start}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def normalize_days(days: Days) -> list[date]:
    """Normalize a date, an iterable of dates or None (today in UTC) to an ascending list of distinct dates.

    Schedulers often pass a datetime as the logical date; it is truncated to its own calendar date.
    """
    if days is None:
        return [today()]
    if isinstance(days, date):
        days = [days]
    return sorted({day.date() if isinstance(day, datetime) else day for day in days})


def batch_days(df: DataFrame) -> list[date]:
    """Collect the distinct batch dates in ``df``, oldest first."""
    return sorted(
        row.batch_date for row in df.select("batch_date").distinct().collect()
    )


def is_in_days(date_expr: str, days: Iterable[date]) -> Column:
    """Check whether SQL expression ``date_expr`` is in ``days``, avoiding ``Column.isin``'s per-value JVM calls."""
    literals = ", ".join(f"DATE '{value.isoformat()}'" for value in days)
    return F.expr(f"{date_expr} IN ({literals})" if literals else "false")


def in_batches(days: Iterable[date]) -> Column:
    """Check whether the row's ``batch_date`` is in ``days``."""
    return is_in_days("batch_date", days)
