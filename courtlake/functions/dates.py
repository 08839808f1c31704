"""Date and time helpers. Timestamps are timezone-naive UTC, regardless of the session time zone."""

import re
from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_date(value: date | str) -> date:
    """Parse a date argument. Strings must be valid dates in YYYY-MM-DD format."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(value)):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {value!r}")
    return date.fromisoformat(str(value))


def validate_date_range(start: date | str, end: date | str) -> tuple[date, date]:
    """Validate an inclusive date range and return its start and end dates."""
    start, end = strict_date(start), strict_date(end)
    if start > end:
        raise ValueError(f"the range starts on {start}, after its end on {end}")
    return start, end


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def in_dates(column: str, days: Iterable[date | str]) -> Column:
    """Build a filter matching a date column against ``days``. Supports predicate pushdown."""
    date_literals = ", ".join(f"DATE '{strict_date(day)}'" for day in days)
    return F.expr(f"{column} IN ({date_literals})" if date_literals else "false")


def matches_optional_date(column: str, day: date | str | None) -> Column:
    """Build a filter matching ``day``, or any non-null date if ``day`` is None."""
    return F.isnotnull(column) if day is None else in_dates(column, [day])


def not_in_dates(column: str, days: Iterable[date | str]) -> Column:
    """Build the inverse of ``in_dates``, also matching rows with a null date."""
    return F.isnull(column) | ~in_dates(column, days)


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per calendar date from ``start`` to ``end``, inclusive."""
    return F.explode(F.sequence(start, end))
