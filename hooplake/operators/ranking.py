"""Leaderboards and previews. Each task selects its local top k rows before results are merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id


def top_k(
    df: DataFrame, order: Sequence[Column | str], k: int, number: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows by ``order``, with a 1-based row number as the first column."""
    # With a single partition of at most k rows, the generated IDs are consecutive from 0.
    top_df = df.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
    return top_df.select(
        (monotonically_increasing_id() + 1).cast("int").alias(number), "*"
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit before the shuffle, so each task sends at most ``k`` rows per group
    (for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def preview(
    df: DataFrame, n: int = 20, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first ``n`` rows with a ``row_no`` column.

    Sorts by all columns by default so the result is deterministic.
    """
    return top_k(df, order_by or df.columns, n, number="row_no")
