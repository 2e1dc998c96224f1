"""Transformations for players traded mid-season.

A stint is one player's totals for one team in one season. A traded player has several stints plus a
combined row with their totals. Summing both would double-count the player, so Gold keeps the stints
and records the trade as a flag.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_substr

from hooplake.operators.cleansing import drop_missing
from hooplake.operators.filters import distinct_values
from hooplake.operators.joins import join_lookup_salted
from hooplake.schemas import COMBINED_MARKERS

PLAYER_SEASON = ("player_id", "season")


def filter_combined_rows(
    df: DataFrame, markers: Iterable[str] = COMBINED_MARKERS
) -> DataFrame:
    """Keep only the combined season totals of traded players."""
    return df.filter(col("team").isin(*markers))


def filter_stint_rows(
    df: DataFrame, markers: Iterable[str] = COMBINED_MARKERS
) -> DataFrame:
    """Keep only stints, dropping combined rows and rows with a null team."""
    return df.filter(~col("team").isin(*markers))


def extract_team_count(combined: DataFrame) -> DataFrame:
    """Parse ``team_count`` from the team marker, e.g. 3 for ``3TM``, or null if it has no digit."""
    return combined.withColumn(
        "team_count", regexp_substr("team", lit("[0-9]")).cast("int")
    )


def default_team_count(stints: DataFrame) -> DataFrame:
    """Set ``team_count`` to 1, since each stint covers one team."""
    return stints.withColumn("team_count", lit(1))


def flag_changed_team(
    stints: DataFrame,
    combined: DataFrame,
    hot_player_ids: Collection[str | None] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``changed_team``: 1 if the player has a combined row in that season, else 0.

    The row count is preserved, and stints with a null player ID get 0. ``hot_player_ids`` lists
    skewed IDs to salt and does not affect the result. ``within`` lists additional join keys, such
    as the month in a table with multiple snapshots.
    """
    join_keys = (*PLAYER_SEASON, *within)
    traded = distinct_values(drop_missing(combined, PLAYER_SEASON), *join_keys)
    trade_flags = traded.withColumn("_traded", lit(1))
    flagged_df = join_lookup_salted(stints, trade_flags, join_keys, hot_player_ids)
    return flagged_df.withColumn("changed_team", coalesce("_traded", lit(0))).drop(
        "_traded"
    )
