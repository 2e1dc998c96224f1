"""Lookup joins and hot key detection for skewed data."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from hooplake.functions.casts import quoted
from hooplake.sources.storage import create_local_relation

# A key is hot if it has more than this many rows and more than 0.1% of all rows.
HOT_ROWS = 100_000

# Maximum row count for broadcasting a narrow table to avoid shuffling much wider rows.
FEW_ROWS = 500_000

# Target row count for a task that joins and writes part of an output partition.
FILE_ROWS = 1_000_000
# Adaptive query execution (AQE) cannot split these tasks, so a much smaller fraction counts as hot.
MOST_HOT_IN_FOLDERS = 100_000

_MOST_HOT_VALUES = 1_000
_SAMPLE_ROWS = 100_000
# Minimum expected sample count for a key at the hot threshold.
_LEAST_DRAWS = 100
_SALTS = 256


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which must have one row per key, adding its non-key columns.

    The join is null-safe; drop null keys from ``lookup`` if they should not match.

    No broadcast hint is applied, so Spark broadcasts the lookup only if it is small. Otherwise AQE
    splits skewed partitions across tasks, but only if both sides come directly from a shuffle. An
    aggregated lookup would reuse its existing partitioning and prevent this optimization. The
    null-safe comparison forces the required shuffle.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(lookup: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table if it has at most ``FEW_ROWS`` rows."""
    return broadcast(lookup) if rows <= FEW_ROWS else lookup


def join_lookup_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: Collection[object],
) -> DataFrame:
    """Run ``join_lookup``, salting rows whose first join key is in ``hot_keys``.

    The salt comes from the input partition ID, so even exact duplicates stay distributed. Only
    lookup rows for hot keys are replicated per salt. ``hot_keys`` does not affect the result.
    """
    if not hot_keys:
        return join_lookup(rows, lookup, keys)
    is_hot = _null_safe_isin(keys[0], hot_keys)
    row_salt = when(is_hot, spark_partition_id() % _SALTS).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, _SALTS - 1).otherwise(0)))
    salted = rows.withColumn("_salt", row_salt)
    return join_lookup(
        salted, lookup.withColumn("_salt", all_salts), [*keys, "_salt"]
    ).drop("_salt")


def join_lookup_by_partition(
    rows: DataFrame,
    lookup: DataFrame,
    partition_cols: Sequence[str],
    key: str,
    hot_keys: Collection[object],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup on ``partition_cols`` and ``key``, reusing the shuffle for a partitioned write.

    Each output partition gets one task per ``FILE_ROWS`` rows. Regular keys are hashed to one of
    those tasks, while ``hot_keys`` are spread across all of them. ``partition_cols`` must be
    non-null and have at most ``FEW_ROWS`` distinct combinations, which bounds the broadcast of task
    assignments. Pass ``sizes`` to reuse precomputed row counts per partition.
    """
    sizes = rows.groupBy(*partition_cols).count() if sizes is None else sizes
    partition_counts = sizes.take(FEW_ROWS + 1)
    if len(partition_counts) > FEW_ROWS or any(
        None in partition for partition in partition_counts
    ):
        raise ValueError(
            f"{', '.join(partition_cols)} must have few values, and no nulls"
        )
    task_ranges, num_tasks = [], 0
    for *partition, count in partition_counts:
        partition_tasks = -(-count // FILE_ROWS)
        task_ranges.append((*partition, num_tasks, partition_tasks))
        num_tasks += partition_tasks
    schema = (
        StructType(sizes.schema.fields[:-1])
        .add("_first", "integer")
        .add("_tasks", "integer")
    )
    layout = broadcast(create_local_relation(rows.sparkSession, task_ranges, schema))

    def repartition(df: DataFrame, bucket: Column) -> DataFrame:
        assigned = df.join(layout, list(partition_cols)).withColumn("_place", bucket)
        assigned = assigned.withColumn("_task", expr("int(_first + _place)"))
        return assigned.drop("_first", "_tasks", "_place").repartitionById(
            max(num_tasks, 1), "_task"
        )

    is_hot = _null_safe_isin(key, hot_keys)
    num_buckets = col("_tasks")
    hashed = pmod(xxhash64(key), num_buckets)
    row_bucket = when(is_hot, spark_partition_id() % num_buckets).otherwise(hashed)
    all_buckets = when(is_hot, sequence(lit(0), num_buckets - 1)).otherwise(
        array(hashed)
    )
    left = repartition(rows, row_bucket)
    right = repartition(lookup, explode(all_buckets))
    aliases = {name: f"_lookup_{name}" for name in (*partition_cols, "_task", key)}
    # A null-safe comparison would stop Spark from detecting that both sides are co-partitioned.
    conditions = [
        col(name) == col(aliases[name]) for name in (*partition_cols, "_task")
    ]
    conditions.append(col(key).eqNullSafe(col(aliases[key])))
    joined = left.join(right.withColumnsRenamed(aliases), conditions, "left")
    lookup_cols = [name for name in lookup.columns if name not in aliases]
    return joined.select(*map(quoted, [*rows.columns, *lookup_cols]))


def _null_safe_isin(name: str, values: Collection[object]) -> Column:
    return col(name).isin(*values) | (col(name).isNull() & lit(None in values))


def min_sample_fraction() -> float:
    """Return the minimum sample fraction needed to detect hot keys in a table of any size."""
    return min(_LEAST_DRAWS / HOT_ROWS, 1.0)


def estimate_hot_keys(
    df: DataFrame,
    column: str,
    rows: int,
    most: int = _MOST_HOT_VALUES,
    draws: DataFrame | None = None,
) -> list:
    """Estimate the hot keys in ``column`` by sampling ``df``, whose row count is ``rows``.

    A hot key must account for more than ``1 / most`` of the rows, which bounds the result size. To
    reuse a sample taken at ``min_sample_fraction``, pass each value and its ``count`` as ``draws``.
    """
    if rows <= HOT_ROWS:
        return []
    threshold = max(HOT_ROWS, rows / most)
    fraction = min_sample_fraction()
    if draws is None:
        fraction = min(max(_SAMPLE_ROWS / rows, _LEAST_DRAWS / threshold), 1.0)
        draws = df.select(column).sample(fraction, seed=0).groupBy(column).count()
    hot_keys_df = draws.filter(col("count") > fraction * threshold)
    return [value for value, _ in hot_keys_df.collect()]
