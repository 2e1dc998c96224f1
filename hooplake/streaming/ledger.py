"""Conversion of game reports, including corrections and voided games, into additive deltas.

Spark's state store tracks each game's latest revision. Every change is recorded in a ledger: an
entry with weight 1 adds a result, and an entry with weight -1 retracts an earlier one. Each
micro-batch appends only its own entries and looks up only games seen in earlier batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, max_by, struct, when

from hooplake.analytics.games import is_played
from hooplake.operators.cleansing import drop_missing
from hooplake.operators.filters import values_if_few
from hooplake.sources.changelog import ChangeLog, sum_by_key
from hooplake.sources.storage import cached

_RESULT_COLUMNS = (
    "lg",
    "season",
    "game_date",
    "home_team",
    "away_team",
    "home_pts",
    "away_pts",
)
_ENTRY_COLUMNS = ("game_id", *_RESULT_COLUMNS, "weight")
_LEDGER_SCHEMA = """
    game_id BIGINT, lg STRING, season INT, game_date DATE, home_team STRING, away_team STRING,
    home_pts INT, away_pts INT, weight BIGINT
"""


def latest_revisions(reports: DataFrame) -> DataFrame:
    """Return each game's latest result and, if seen in an earlier batch, its range of seasons.

    In a stream, ``current_timestamp`` is the micro-batch timestamp and is stable across retries.
    """
    seen_before = F.min("batch_time") < F.max("batch_time")
    season_bounds = struct(F.min("season").alias("low"), F.max("season").alias("high"))
    return (
        reports.withColumn("batch_time", current_timestamp())
        .groupBy("game_id")
        .agg(
            max_by(struct(*_RESULT_COLUMNS), "revision").alias("result"),
            when(seen_before, season_bounds).alias("booked"),
        )
    )


def open_ledger(spark: SparkSession, path: str) -> ChangeLog:
    """Open a ledger changelog that drops offsetting entries during compaction."""
    # Sort by season so that scans can skip other seasons using Parquet statistics.
    return ChangeLog(
        spark,
        path,
        _LEDGER_SCHEMA,
        lambda df: consolidate_entries(df).sortWithinPartitions("season"),
    )


def update_ledger(
    games: DataFrame,
    ledger: ChangeLog,
    batch: int,
    update_downstream: Callable[[DataFrame], None],
) -> None:
    """Append the entries that reconcile the ledger with the output of ``latest_revisions``.

    ``update_downstream`` receives the entries first, to update derived tables. A batch retried
    after a restart therefore either produces the same entries or is a no-op.
    """
    with cached(
        games.selectExpr("game_id", "result.*", "1L AS weight", "booked")
    ) as latest_df:
        seen_games = drop_missing(latest_df, ["booked"])
        # This consumes the entire batch, which Spark requires in order to commit its state.
        prior_entries = ledger.changes().filter(_ledger_season_filter(seen_games))
        if ledger.holds(batch):
            return
        retractions = prior_entries.join(seen_games, "game_id", "semi").withColumn(
            "weight", -col("weight")
        )
        results = latest_df.filter(is_played()).select(*_ENTRY_COLUMNS)
        with cached(consolidate_entries(results.unionByName(retractions))) as entries:
            update_downstream(entries)
            ledger.append(entries, batch)


def _ledger_season_filter(seen_games: DataFrame) -> Column:
    """Build a filter on the games' seasons, covering the full range if a game's season changed."""
    spans = values_if_few(seen_games, "booked")
    if spans is None:
        return lit(True)
    changed_seasons = [
        season for span in spans if span.low != span.high for season in span
    ]
    in_range = col("season").between(
        min(changed_seasons, default=None), max(changed_seasons, default=None)
    )
    return (
        col("season").isin([span.low for span in spans if span.low is not None])
        | in_range
    )


def consolidate_entries(entries: DataFrame) -> DataFrame:
    """Sum the weights of otherwise identical entries, dropping those that net to zero."""
    return sum_by_key(entries.drop("weight").columns)(entries)
