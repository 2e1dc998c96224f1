"""Queries that run each streaming job to completion by replaying a full table in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hooplake.plans.bronze import read_bronze
from hooplake.queries import inputs
from hooplake.queries.ingest import CLEANED_TABLES, LANDED_FILE
from hooplake.queries.inputs import GAME_CTES, PLAYER_CTES, SEASONS
from hooplake.schemas import (
    ARCHIVE_FEED_SCHEMA,
    FILE_FEED_SCHEMA,
    PLAYERS,
    POINTS_FEED_SCHEMA,
    REPORT_FEED_SCHEMA,
)
from hooplake.sources.lake import Lake
from hooplake.sources.readers import scan_all_snapshots
from hooplake.streaming import ingest, intake, leaderboard, standings, streaks
from hooplake.streaming.runner import replay, await_termination

_FEEDS = {
    "source_archives": ARCHIVE_FEED_SCHEMA,
    "bronze_files": FILE_FEED_SCHEMA,
    "player_totals": POINTS_FEED_SCHEMA,
    "game_reports": REPORT_FEED_SCHEMA,
}


def _replay_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return replay(spark, inputs.path(data_dir, name), _FEEDS[name])


def stream_archive_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream archives into Bronze and list the current version of each file."""
    lake = Lake.temporary(spark)
    await_termination(
        ingest.start_landing(_replay_feed(spark, data_dir, "source_archives"), lake)
    )
    return read_bronze(spark, lake).select(*LANDED_FILE)


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming player files into monthly Silver snapshots, then total rows and points."""
    lake = Lake.temporary(spark)
    await_termination(
        ingest.start_cleaning(_replay_feed(spark, data_dir, "bronze_files"), lake)
    )
    return (
        scan_all_snapshots(spark, lake, PLAYERS)
        .groupBy("ingest_date", "season", "team")
        .agg(count("*").alias("row_count"), F.sum("pts").alias("pts"))
    )


STREAM_BRONZE_TO_SILVER_SQL = f"""
    WITH {CLEANED_TABLES}
    SELECT ingest_date, season, team, count(*) AS row_count, sum(pts) AS pts
    FROM cleaned_players GROUP BY ALL
"""


def stream_season_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each season's top ten scorers as snapshots and corrections arrive."""
    lake = Lake.temporary(spark)
    await_termination(
        leaderboard.start_leaderboard(
            _replay_feed(spark, data_dir, "player_totals"), lake, SEASONS
        )
    )
    return leaderboard.read_leaderboard(spark, lake)


STREAM_SEASON_LEADERBOARD_SQL = f"""
    WITH {PLAYER_CTES},
    current_points AS (
        FROM monthly_stints WHERE player_id IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY player_id, season, team ORDER BY ingest_date DESC, pts DESC
        )
    )
    SELECT season,
        row_number() OVER (PARTITION BY season ORDER BY sum(pts) DESC, player_id)::INTEGER AS place,
        player_id, sum(pts) AS pts
    FROM current_points WHERE pts IS NOT NULL GROUP BY season, player_id QUALIFY place <= 10
"""


def stream_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain standings from the game feed, retracting superseded and voided results."""
    lake = Lake.temporary(spark)
    await_termination(
        standings.start_standings(_replay_feed(spark, data_dir, "game_reports"), lake)
    )
    return standings.read_standings(spark, lake)


STREAM_STANDINGS_SQL = f"""
    WITH {GAME_CTES}
    SELECT lg, season, team, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
        count(*) FILTER (won AND at_home) AS home_wins,
        sum(own)::BIGINT AS pts_for, sum(other)::BIGINT AS pts_against
    FROM sides GROUP BY ALL
"""


def stream_current_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each team's current streak, handling late-arriving and corrected results."""
    lake = Lake.temporary(spark)
    await_termination(
        streaks.start_streaks(_replay_feed(spark, data_dir, "game_reports"), lake)
    )
    return streaks.read_streaks(spark, lake)


STREAM_CURRENT_STREAKS_SQL = f"""
    WITH {GAME_CTES},
    running AS (
        FROM sides WINDOW since AS (PARTITION BY lg, team ORDER BY game_date DESC, game_id DESC)
        QUALIFY min(won) OVER since = max(won) OVER since
    )
    SELECT lg, team, won, count(*) AS games, min(game_date) AS start_date,
        max(game_date) AS last_date, last(game_id ORDER BY game_date, game_id) AS last_game_id
    FROM running GROUP BY ALL
"""


def stream_game_feed_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store deduplicated game reports and summarize daily feed volume, corrections and delay."""
    lake = Lake.temporary(spark)
    await_termination(
        *intake.start_intake(_replay_feed(spark, data_dir, "game_reports"), lake)
    )
    return intake.summarize_feed_health(spark, lake)


STREAM_GAME_FEED_INTAKE_SQL = """
    SELECT report_date, count(*) AS reports, sum(deliveries - 1)::BIGINT AS copies,
        count(*) FILTER (revision > 1) AS corrections,
        count(*) FILTER (report_date - game_date > 1) AS late_reports,
        max(report_date - game_date)::INTEGER AS max_delay_days
    FROM (
        SELECT game_id, revision, game_date, count(*) AS deliveries,
            make_timestamp(epoch_us(reported_at))::DATE AS report_date
        FROM game_reports GROUP BY ALL
    )
    GROUP BY report_date
"""
