"""League standings, updated incrementally from the game feed using each batch's ledger entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hooplake.analytics.games import CLUB_SEASON, club_games
from hooplake.sources.changelog import ChangeLog, sum_by_key
from hooplake.sources.lake import Lake
from hooplake.streaming.ledger import update_ledger, latest_revisions, open_ledger
from hooplake.streaming.runner import start_foreach_batch

TABLE = "standings"

# SQL expressions for one game's contribution to a club's season totals.
_METRIC_EXPRESSIONS = {
    "wins": "int(won)",
    "losses": "int(NOT won)",
    "home_wins": "int(won AND at_home)",
    "pts_for": "pts_for",
    "pts_against": "pts_against",
}
_STANDINGS_SCHEMA = "lg STRING, season INT, team STRING, " + ", ".join(
    f"{name} BIGINT" for name in _METRIC_EXPRESSIONS
)


def start_standings(
    reports: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain each club's wins, losses and points per season."""
    return start_foreach_batch(
        latest_revisions(reports), _apply_batch, lake, TABLE, every
    )


def read_standings(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the current standings, excluding clubs whose games have all been retracted."""
    return _open_standings_changelog(spark, lake).current()


def _open_standings_changelog(spark: SparkSession, lake: Lake) -> ChangeLog:
    return ChangeLog(
        spark, lake.gold(TABLE), _STANDINGS_SCHEMA, sum_by_key(CLUB_SEASON)
    )


def _apply_batch(games: DataFrame, lake: Lake, batch: int) -> None:
    spark = games.sparkSession
    delta_exprs = [
        f"weight * {expr} AS {name}" for name, expr in _METRIC_EXPRESSIONS.items()
    ]

    def update_standings(entries: DataFrame) -> None:
        _open_standings_changelog(spark, lake).append(
            club_games(entries).selectExpr(*CLUB_SEASON, *delta_exprs), batch
        )

    update_ledger(
        games,
        open_ledger(spark, lake.state(f"{TABLE}/ledger")),
        batch,
        update_standings,
    )
