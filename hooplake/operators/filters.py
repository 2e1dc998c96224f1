"""Row filtering and inspection. All filters support Parquet predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from hooplake.functions.dates import month_start, utc_month
from hooplake.schemas import FIRST_SEASON, TEAM_CODES, EXCLUDED_FILES

# Maximum number of distinct values to collect for scan pruning. Above this, a full scan is used.
MOST_LISTED = 10_000


def season_range(first: int = FIRST_SEASON, last: int | None = None) -> range:
    """Return the seasons from ``first`` to ``last`` (default: the current year), inclusive."""
    last = datetime.now(timezone.utc).year if last is None else last
    if last < first:
        raise ValueError(f"the last season, {last}, is before the first, {first}")
    return range(first, last + 1)


def seasons_until(
    month: str | None, first: int = FIRST_SEASON, last: int | None = None
) -> range:
    """Return the ``season_range`` for a monthly snapshot, with ``last`` defaulting to its year."""
    return season_range(
        first, month_start(month).year if month and last is None else last
    )


def filter_season(df: DataFrame, season: int | str) -> DataFrame:
    """Filter to one season. Accepts a string so job arguments can be passed directly."""
    return df.filter(col("season") == int(season))


def filter_season_range(
    df: DataFrame, first: int = FIRST_SEASON, last: int | None = None
) -> DataFrame:
    """Filter to the seasons in ``season_range(first, last)``."""
    seasons = season_range(first, last)
    if len(seasons) == 1:
        return filter_season(df, first)
    return df.filter(col("season").between(seasons[0], seasons[-1]))


def filter_valid_teams(df: DataFrame, teams: Iterable[str] = TEAM_CODES) -> DataFrame:
    """Keep rows whose team exactly matches a code in ``teams``."""
    return df.filter(col("team").isin(*teams))


def exclude_files(df: DataFrame, names: Iterable[str] = EXCLUDED_FILES) -> DataFrame:
    """Drop rows whose file name exactly matches one of ``names``."""
    return df.filter(~col("file_name").isin(*names))


def lookup_rows(df: DataFrame, **filters: object) -> DataFrame:
    """Keep rows that match all column filters, e.g. ``lookup_rows(df, team="2TM")``.

    A collection matches any of its values, and None leaves that column unfiltered.
    """
    for name, value in filters.items():
        if isinstance(value, (list, tuple, set, frozenset, range)):
            df = df.filter(col(name).isin(*value))
        elif value is not None:
            df = df.filter(col(name) == value)
    return df


def distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of values in ``columns``."""
    return df.select(*columns).distinct()


def partition_values(df: DataFrame, column: str) -> list:
    """Collect the sorted distinct non-null values of a low-cardinality column, such as season."""
    return sorted(row[0] for row in distinct_values(df, column).dropna().collect())


def values_if_few(df: DataFrame, column: str) -> list | None:
    """Return the sorted distinct non-null values, or None if there are over ``MOST_LISTED``."""
    rows = distinct_values(df, column).dropna().orderBy(column).take(MOST_LISTED + 1)
    return [value for (value,) in rows] if len(rows) <= MOST_LISTED else None


def latest_month(df: DataFrame) -> str | None:
    """Return the latest ``ingest_date``, or None if there are no rows."""
    latest_row = df.select("ingest_date").orderBy(desc("ingest_date")).first()
    return latest_row.ingest_date if latest_row else None


def filter_month(df: DataFrame, month: str | None = None) -> DataFrame:
    """Filter to one monthly snapshot, defaulting to the latest.

    The month is resolved to a literal first to enable partition pruning.
    """
    return df.filter(
        col("ingest_date") == lit(latest_month(df) if month is None else month)
    )


def add_ingest_month(df: DataFrame, as_of: date | Column | str) -> DataFrame:
    """Add the snapshot key ``ingest_date`` from a date, or from a timestamp column read in UTC."""
    month = lit(f"{as_of:%Y-%m}") if isinstance(as_of, date) else utc_month(as_of)
    return df.withColumn("ingest_date", month)
