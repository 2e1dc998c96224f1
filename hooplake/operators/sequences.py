"""Ordered per-key computations that stay parallel under key skew.

A window function processes all rows of a key in one task, which is fastest for small keys. Only
skewed keys are sorted across the cluster and split into fixed-size blocks. Windows then run per
block, using a few overlap rows or offsets to carry over state from the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from hooplake.operators.joins import join_lookup
from hooplake.sources.storage import materialize, create_local_relation

BLOCK = "_block"
_POSITION = "_position"


@dataclass(frozen=True)
class SplitConfig:
    """Skew settings: keys with more than ``above`` rows are split into blocks of ``block_rows``."""

    above: int = 500_000
    block_rows: int = 50_000


SPLITTING = SplitConfig()


def cut_into_blocks(df: DataFrame, order: Sequence[str], block_rows: int) -> DataFrame:
    """Sort and index rows globally, assigning ``block_rows`` consecutive rows to each ``BLOCK``.

    The sorted rows are materialized because range partition boundaries can change on recomputation.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        ),
        "sorted",
    )
    # This collects only one row per shuffle partition, regardless of input size.
    stats = sorted(sorted_df.groupBy("_range").agg(F.min("_id"), count("*")).collect())
    starts = accumulate((size for _, _, size in stats), initial=0)
    offsets = create_local_relation(
        df.sparkSession,
        [
            (range_id, start - first_id)
            for (range_id, first_id, _), start in zip(stats, starts)
        ],
        "_range INT, _shift BIGINT",
    )
    return (
        sorted_df.join(broadcast(offsets), "_range")
        .withColumn(_POSITION, col("_id") + col("_shift"))
        .select(
            *df.columns, _POSITION, expr(f"{_POSITION} DIV {block_rows}").alias(BLOCK)
        )
    )


class Sequences:
    """Window operations over one sequence per key, split into blocks if ``block_rows`` is set.

    ``order`` must be unique within each key.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        block_rows: int = 0,
    ):
        self._columns = df.columns
        self._keys = list(keys)
        self._block_rows = block_rows
        self._split = block_rows > 0
        self._rows = (
            cut_into_blocks(df, [*keys, *order], block_rows) if self._split else df
        )
        self._piece = [*keys, BLOCK] if self._split else self._keys
        self._window = Window.partitionBy(*self._piece).orderBy(*order)
        self._so_far = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def with_trailing(
        self, size: int, measures: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> DataFrame:
        """Add ``measures(window)`` over the current row and the ``size - 1`` preceding rows."""
        columns = measures(self._window.rowsBetween(1 - size, Window.currentRow))
        return self._looking_back(size - 1, columns).drop(BLOCK, _POSITION)

    def with_run_number(self, name: str, value_col: str) -> DataFrame:
        """Add a 1-based number for each run of consecutive equal, non-null ``value_col`` values."""
        is_run_start = ~col(value_col).eqNullSafe(lag(value_col).over(self._window))
        flagged_df = self._looking_back(1, {"_starts_run": is_run_start.cast("int")})
        return self._running_total(flagged_df, name, "_starts_run").select(
            *self._columns, name
        )

    def _looking_back(self, lookback: int, columns: Mapping[str, Column]) -> DataFrame:
        """Evaluate window expressions, replicating ``lookback`` preceding rows into each block."""
        if not self._split:
            return self._rows.withColumns(dict(columns))
        last_block = expr(f"({_POSITION} + {lookback}) DIV {self._block_rows}")
        return (
            self._rows.withColumnRenamed(BLOCK, "_home")
            .withColumn(BLOCK, explode(sequence("_home", last_block)))
            .withColumns(dict(columns))
            .filter(col(BLOCK) == col("_home"))
            .drop("_home")
        )

    def _running_total(self, rows: DataFrame, name: str, value_col: str) -> DataFrame:
        running_df = rows.withColumn(name, F.sum(value_col).over(self._so_far))
        if not self._split:
            return running_df
        window = Window.partitionBy(*self._keys).orderBy(BLOCK)
        prior_sum = F.sum(F.sum(value_col)).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = rows.groupBy(*self._piece).agg(prior_sum.alias("_carried"))
        total = coalesce(col(name) + col("_carried"), name, "_carried")
        return join_lookup(running_df, offsets, self._piece).withColumn(name, total)


def apply_per_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[Sequences], DataFrame],
    counted: DataFrame | None = None,
    splitting: SplitConfig | None = SPLITTING,
) -> DataFrame:
    """Apply ``transform`` to each key's sequence, splitting skewed keys into blocks.

    If given, ``counted`` is used to detect skew. It should be cheaper to scan than ``df`` and have
    at least as many rows per key. Pass ``splitting=None`` when keys are known not to be skewed.
    """
    if splitting is None:
        return transform(Sequences(df, keys, order))
    key_counts = (df if counted is None else counted).groupBy(*keys).count()
    skewed_keys = key_counts.filter(col("count") > splitting.above)
    if skewed_keys.isEmpty():
        return transform(Sequences(df, keys, order))
    skewed_keys = materialize(skewed_keys, "keys")
    regular_df, skewed_df = (
        join_lookup(df, skewed_keys, keys, how) for how in ("anti", "semi")
    )
    split_sequences = Sequences(skewed_df, keys, order, splitting.block_rows)
    return transform(Sequences(regular_df, keys, order)).unionByName(
        transform(split_sequences)
    )


def win_loss_streaks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    won: str = "won",
    counted: DataFrame | None = None,
    splitting: SplitConfig | None = SPLITTING,
) -> DataFrame:
    """Return one row per winning or losing streak. Null outcomes do not break a streak.

    ``streak_no`` numbers each key's streaks from 1; ``start`` and ``end`` are the first and last
    values of the leading ``order`` column, and ``length`` is the row count.
    """
    outcomes = df.filter(col(won).isNotNull()).select(*keys, *order, won)
    runs = apply_per_sequence(
        outcomes,
        keys,
        order,
        lambda seq: seq.with_run_number("streak_no", won),
        counted,
        splitting,
    )
    return runs.groupBy(*keys, "streak_no", won).agg(
        F.min(order[0]).alias("start"),
        F.max(order[0]).alias("end"),
        count("*").alias("length"),
    )
