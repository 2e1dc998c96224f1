"""Data quality metrics, and validations that fail a job before it writes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from hooplake.functions.casts import cast_column, is_missing, quoted


class QualityError(ValueError):
    """Raised when the input fails a data quality check."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise if any required column is missing."""
    actual_cols = set(df.columns)
    missing_cols = [name for name in columns if name not in actual_cols]
    if missing_cols:
        raise QualityError(f"missing columns: {', '.join(missing_cols)}")


def require_schema(df: DataFrame, schema: StructType) -> None:
    """Raise if a ``schema`` column is missing or has the wrong type. Extra columns are allowed."""
    require_columns(df, schema.names)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if mismatches:
        raise QualityError(f"wrong types: {'; '.join(mismatches)}")


def row_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows, overall or per group."""
    return df.groupBy(*by).agg(count("*").alias("row_count"))


def require_rows(
    df: DataFrame, seasons: Sequence[int] | None = None, name: str = "table"
) -> int:
    """Return the row count, within ``seasons`` if given. Raise if ``df`` or any season is empty."""
    if seasons is None:
        total = df.count()
        if total == 0:
            raise QualityError(f"{name} has no rows")
        return total
    counts = dict(
        row_counts(df.filter(col("season").isin(*seasons)), ["season"]).collect()
    )
    return require_seasons(counts, seasons, name)


def require_seasons(
    counts: Mapping[int, int], seasons: Sequence[int], name: str
) -> int:
    """Raise if any season is missing from ``counts``; otherwise return the total row count."""
    missing_seasons = [str(season) for season in seasons if season not in counts]
    if missing_seasons:
        raise QualityError(
            f"{name} has no rows for season {', '.join(missing_seasons)}"
        )
    return sum(counts.values())


def check_schema(
    df: DataFrame, schema: StructType, by: Sequence[str] = ()
) -> DataFrame:
    """Count missing values, successful casts and failed casts for each column in ``schema``.

    All columns are checked in a single pass. Raises if a column is missing.
    """
    require_columns(df, schema.names)
    metrics = [
        struct(
            lit(target.name).alias("column_name"),
            lit(target.dataType.simpleString()).alias("target_type"),
            count(when(is_missing(df.schema[target.name]), 1)).alias("missing"),
            count(cast_column(df.schema[target.name], target.dataType)).alias(
                "readable"
            ),
        )
        for target in schema
    ]
    return (
        df.groupBy(*by)
        .agg(count("*").alias("rows"), array(*metrics).alias("tallies"))
        .select(*by, "rows", inline("tallies"))
        .withColumn("unreadable", col("rows") - col("missing") - col("readable"))
        .drop("rows")
    )


def check_rules(
    df: DataFrame, rules: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Count violations of each rule in a single pass, skipping rows where it evaluates to null."""
    metrics = [
        struct(
            lit(name).alias("rule_name"),
            count(condition).alias("checked"),
            count_if(~condition).alias("violations"),
            (count("*") - count(condition)).alias("skipped"),
        )
        for name, condition in rules.items()
    ]
    return (
        df.groupBy(*by)
        .agg(array(*metrics).alias("tallies"))
        .select(*by, inline("tallies"))
    )


def control_totals(
    df: DataFrame, by: Sequence[Column | str], measure: str
) -> DataFrame:
    """Return the row count, non-null cell count and sum of ``measure`` for each group."""
    non_null_count = expr(" + ".join(f"count({quoted(name)})" for name in df.columns))
    return df.groupBy(*by).agg(
        count("*").alias("row_count"),
        non_null_count.alias("filled_cells"),
        F.sum(measure).cast("double").alias("total"),
    )
