"""Top scorers per season, updated incrementally as snapshot rows and corrections arrive.

A correction can lower a total and let any player move up, so the leaderboard alone is not enough
state. The job stores the current points for every stint. Each micro-batch compares its players with
the current leaders, and re-ranks a full season only if it updates one of that season's leaders.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit
from pyspark.sql.streaming import StreamingQuery

from hooplake.analytics.players import filter_identified_stints
from hooplake.operators.cleansing import deduplicate, drop_missing, enforce_schema
from hooplake.operators.filters import (
    filter_season_range,
    filter_valid_teams,
    lookup_rows,
    season_range,
)
from hooplake.operators.ranking import top_k_per_group
from hooplake.schemas import PLAYERS, POINTS_FEED_SCHEMA
from hooplake.sources.changelog import ChangeLog
from hooplake.sources.lake import Lake
from hooplake.streaming.runner import start_foreach_batch

TABLE = "season_leaderboard"

_STINT_SCHEMA = (
    "player_id STRING, season INT, team STRING, ingest_date STRING, pts DOUBLE"
)
_LEADERBOARD_SCHEMA = (
    "season INT, place INT, player_id STRING, pts DOUBLE, batch BIGINT"
)
_PLAYER_SEASON_KEY = ["season", "player_id"]


def start_leaderboard(
    snapshots: DataFrame,
    lake: Lake,
    seasons: range | None = None,
    k: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the top ``k`` scorers per season, using the latest monthly record for each stint.

    By default, ``seasons`` extends through next year's season, which starts this autumn.
    """
    seasons = seasons or season_range(last=date.today().year + 1)
    stints = filter_valid_teams(
        filter_season_range(
            filter_identified_stints(snapshots), seasons[0], seasons[-1]
        )
    )
    points = enforce_schema(
        stints.select(*POINTS_FEED_SCHEMA.names), PLAYERS.subset("pts")
    )
    return start_foreach_batch(points, partial(rank_batch, k=k), lake, TABLE, every)


def rank_batch(points: DataFrame, lake: Lake, batch: int, k: int = 10) -> None:
    """Append a micro-batch of stint points and update the leaderboards of the affected seasons."""
    spark = points.sparkSession
    keep_latest = partial(deduplicate, keys=PLAYERS.key, prefer=["ingest_date", "pts"])
    stint_log = ChangeLog(
        spark, lake.state(f"{TABLE}/stint_points"), _STINT_SCHEMA, keep_latest
    )
    leaderboard_log = _open_leaderboard_changelog(spark, lake)
    leaders = leaderboard_log.current()
    points_with_rank = points.join(leaders, _PLAYER_SEASON_KEY, "left")
    affected_seasons = points_with_rank.groupBy("season").agg(count("place")).collect()
    if not affected_seasons:
        return
    recompute_seasons = [
        season for season, leader_updates in affected_seasons if leader_updates
    ]
    incremental_seasons = [
        season for season, leader_updates in affected_seasons if not leader_updates
    ]

    stint_log.append(points, batch)
    stint_changes = stint_log.changes()
    candidates = lookup_rows(stint_changes, season=incremental_seasons).join(
        points, _PLAYER_SEASON_KEY, "semi"
    )
    totals = (
        keep_latest(
            lookup_rows(stint_changes, season=recompute_seasons).unionByName(candidates)
        )
        .groupBy(*_PLAYER_SEASON_KEY)
        .agg(F.sum("pts").alias("pts"))
        .union(
            lookup_rows(leaders, season=incremental_seasons).select(
                *_PLAYER_SEASON_KEY, "pts"
            )
        )
    )
    # Players with null points rank last but are still stored, so they overwrite stale ranks.
    leaderboard = top_k_per_group(totals, ["season"], [desc("pts"), "player_id"], k)
    leaderboard_log.append(
        leaderboard.withColumn("batch", lit(batch).cast("bigint")), batch
    )


def _open_leaderboard_changelog(spark: SparkSession, lake: Lake) -> ChangeLog:
    keep_latest = partial(deduplicate, keys=["season", "place"], prefer=["batch"])
    return ChangeLog(spark, lake.gold(TABLE), _LEADERBOARD_SCHEMA, keep_latest)


def read_leaderboard(spark: SparkSession, lake: Lake) -> DataFrame:
    return drop_missing(
        _open_leaderboard_changelog(spark, lake).current().drop("batch"), ["pts"]
    )
