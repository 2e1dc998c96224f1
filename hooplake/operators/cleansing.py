"""Typing, missing values and duplicates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, max_by, struct
from pyspark.sql.types import StructType

from hooplake.functions.casts import cast_column, quoted
from hooplake.functions.measures import all_present
from hooplake.operators.joins import join_lookup
from hooplake.operators.quality import require_columns
from hooplake.schemas import PLAYERS, TEAMS
from hooplake.sources.storage import materialize


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert the columns of ``schema``, matched by name; unreadable values become null.

    A missing column is an error. Other columns pass through, and the order is kept.
    """
    require_columns(df, schema.names)
    return df.withColumns(
        {
            target.name: cast_column(df.schema[target.name], target.dataType)
            for target in schema
        }
    )


def cast_player_columns(df: DataFrame) -> DataFrame:
    """Give a player table its Gold types."""
    return enforce_schema(df, PLAYERS.schema)


def cast_team_columns(df: DataFrame) -> DataFrame:
    """Give a team table its Gold types."""
    return enforce_schema(df, TEAMS.schema)


def drop_missing(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop the rows with a null in a required column. Unlike ``dropna``, this reaches the scan."""
    return df.filter(all_present(*required))


def impute_missing(
    df: DataFrame,
    constants: Mapping[str, object] | None = None,
    means: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls with a constant, or with the column's mean in the row's ``by`` group.

    Each filled column gets a ``<name>_imputed`` flag. Columns not named stay as they are: a
    percentage without attempts is rightly null.
    """
    fills = {name: col(f"_mean_{name}") for name in means}
    fills |= {name: lit(value) for name, value in (constants or {}).items()}
    filled = df
    if means:
        averages = df.groupBy(*by).agg(
            *[avg(name).alias(f"_mean_{name}") for name in means]
        )
        if by:
            # Written out, the means have a known size; if that is small, no row is shuffled.
            filled = join_lookup(df, materialize(averages, "means"), by)
        else:
            filled = df.withColumns(
                {n: averages.select(n).scalar() for n in averages.columns}
            )
    flags = {
        f"{name}_imputed": col(name).isNull() & fill.isNotNull()
        for name, fill in fills.items()
    }
    values = {name: coalesce(name, fill) for name, fill in fills.items()}
    return filled.withColumns(values | flags).drop(*[f"_mean_{name}" for name in means])


def deduplicate(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[Column | str]
) -> DataFrame:
    """Keep one whole row per key: the greatest by ``prefer``, nulls lowest.

    ``prefer`` must tell apart any two rows of a key that differ. Each task reduces its own rows
    before the shuffle, so a key with any number of copies costs one row per task.
    """
    row = struct(*[quoted(name) for name in df.columns if name not in keys])
    best = df.groupBy(*keys).agg(max_by(row, struct(*prefer)).alias("_row"))
    return best.select(*keys, "_row.*").selectExpr(*map(quoted, df.columns))
