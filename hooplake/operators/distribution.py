"""Exact percentile ranks and medians in a few very large groups.

``cume_dist`` and ``median`` would put a whole season into one task. Here equal values are counted
first, the distinct values are accumulated in narrow bands side by side, and only one total per band
is accumulated per group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, log1p, signum

from hooplake.operators.joins import join_lookup
from hooplake.sources.storage import materialize

# Bands are about a thousandth wide, relatively. All doubles together fill under 1.5 million.
_BANDS_PER_E_FOLD = 1000


def value_ranks(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Per distinct non-null value, its group's rows: ``equal`` to it, ``at_most`` it, ``total``."""
    band = floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_E_FOLD)
    counts = (
        df.filter(col(value).isNotNull())
        .groupBy(*by, value)
        .agg(count("*").alias("equal"))
        .withColumn("_band", band)
    )
    group = Window.partitionBy(*by)
    in_band = F.sum("equal")
    bands = counts.groupBy(*by, "_band").agg(
        (F.sum(in_band).over(group.orderBy("_band")) - in_band).alias("_below"),
        F.sum(in_band).over(group).alias("total"),
    )
    within = F.sum("equal").over(Window.partitionBy(*by, "_band").orderBy(value))
    return join_lookup(
        counts.withColumn("_within", within), bands, [*by, "_band"]
    ).select(
        *by, value, "equal", (col("_below") + col("_within")).alias("at_most"), "total"
    )


def with_percentiles(
    df: DataFrame, by: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """For each ``{name: value}``, add the share of the group's rows with no greater value."""
    long = df.unpivot(list(by), list(columns.values()), "_column", "_value")
    # Written out, the ranks have a known size; if that is small, the rows are never shuffled.
    ranks = materialize(value_ranks(long, [*by, "_column"], "_value"), "ranks")
    for name, value in columns.items():
        shares = ranks.filter(col("_column") == value).select(
            *by, col("_value").alias(value), (col("at_most") / col("total")).alias(name)
        )
        df = join_lookup(df, shares, [*by, value])
    return df


def exact_median(df: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """The median of each group that has values; the mean of the middle two for an even count."""
    at_most, total = col("at_most"), col("total")
    in_the_middle = (2 * at_most >= total) & (2 * (at_most - col("equal")) <= total)
    middle = value_ranks(df, by, value).filter(in_the_middle)
    return middle.groupBy(*by).agg(avg(value).alias(name))
