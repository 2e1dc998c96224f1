"""Date expressions in UTC, independent of the session time zone."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)

_MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as YYYY-MM."""
    return date_format(utc_date(timestamp), "yyyy-MM")


def month_start(month: str) -> datetime:
    """Return the start of a month in UTC. Raise ``ValueError`` unless the format is YYYY-MM."""
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"a month is written YYYY-MM, not {month!r}")
    return datetime(int(month[:4]), int(month[5:]), 1, tzinfo=timezone.utc)


def month_bounds(month: str) -> tuple[datetime, datetime]:
    """Return the inclusive start and exclusive end of a month."""
    start = month_start(month)
    return start, (start + timedelta(days=31)).replace(day=1)


def in_utc_month(timestamp_column: str, month: str) -> Column:
    """Build a month filter as a timestamp range, so that Parquet scans can skip row groups."""
    start, end = month_bounds(month)
    return (col(timestamp_column) >= start) & (col(timestamp_column) < end)
