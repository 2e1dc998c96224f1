"""Maintain each team's current winning or losing streak from the game stream.

Correcting an old game can merge two streaks, so the current streak alone is not enough state. Each
team's row therefore also stores the trailing streak of every calendar year. A micro-batch recomputes
only the affected years, and the current streak is derived from those yearly summaries.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, least, lit, struct, when, year
from pyspark.sql.streaming import StreamingQuery

from hooplake.analytics.games import GAME_ORDER, closing_runs, club_games
from hooplake.operators.cleansing import deduplicate, drop_missing
from hooplake.operators.filters import partition_values
from hooplake.operators.joins import join_lookup
from hooplake.sources.changelog import ChangeLog
from hooplake.sources.lake import Lake
from hooplake.sources.storage import cached
from hooplake.streaming.ledger import (
    update_ledger,
    latest_revisions,
    consolidate_entries,
    open_ledger,
)
from hooplake.streaming.runner import start_foreach_batch

TABLE = "current_streaks"

_RUN = "won BOOLEAN, games BIGINT, start_date DATE, last_date DATE, last_game_id BIGINT"
_YEARS = f"ARRAY<STRUCT<year INT, unbroken BOOLEAN, {_RUN}>>"
_LINE = f"lg STRING, team STRING, {_RUN}, years {_YEARS}, batch BIGINT"
_CLUB = ("lg", "team")
_CLUB_YEAR = (*_CLUB, "year")


def start_streaks(
    reports: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start the streaming query that updates each team's current streak."""
    return start_foreach_batch(
        latest_revisions(reports), _apply_batch, lake, TABLE, every
    )


def read_streaks(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the current streaks, excluding teams whose games have all been retracted."""
    return drop_missing(
        _open_streaks_changelog(spark, lake).current().drop("years", "batch"), ["won"]
    )


def _open_streaks_changelog(spark: SparkSession, lake: Lake) -> ChangeLog:
    keep_latest = partial(deduplicate, keys=_CLUB, prefer=["batch"])
    return ChangeLog(spark, lake.gold(TABLE), _LINE, keep_latest)


def _apply_batch(games: DataFrame, lake: Lake, batch: int) -> None:
    table = _open_streaks_changelog(games.sparkSession, lake)
    ledger = open_ledger(games.sparkSession, lake.state(f"{TABLE}/ledger"))
    update_ledger(
        games,
        ledger,
        batch,
        partial(_append_streak_updates, ledger=ledger, table=table, batch=batch),
    )


def _append_streak_updates(
    entries: DataFrame, ledger: ChangeLog, table: ChangeLog, batch: int
) -> None:
    """Append an updated row for each team affected by the ledger entries."""
    # Spark does not reuse shuffles downstream of the cached entries, so cache results used twice.
    with cached(_get_affected_years(entries)) as affected_years:
        years = partition_values(affected_years, "year")
        if not years:
            return
        # Filtering directly on the date column lets the scan skip earlier years.
        date_filter = expr(f"game_date >= make_date({min(years)}, 1, 1)")
        prior_entries = ledger.changes().filter(
            date_filter & year("game_date").isin(years)
        )
        with cached(
            _get_trailing_games(prior_entries.unionByName(entries), affected_years)
        ) as team_games:
            changes = _summarize_affected_years(
                closing_runs(team_games, _CLUB_YEAR), affected_years
            )
            stored_rows = join_lookup(
                table.changes().select(*changes.columns), affected_years, _CLUB, "semi"
            )
            table.append(
                _merge_yearly_streaks(
                    table.combine(stored_rows).unionByName(changes), batch
                ),
                batch,
            )


def _get_affected_years(entries: DataFrame) -> DataFrame:
    """Return each affected team-year with the ``earliest`` date its trailing streak depends on.

    Games added by the entries are valid regardless of the ledger's contents. If they include both a
    win and a loss, the streak cannot extend back past both. Otherwise ``earliest`` is null and the
    whole year is recomputed.
    """
    last_win, last_loss = (
        F.max(when((col("weight") > 0) & (col("won") == won), col("game_date")))
        for won in (True, False)
    )
    earliest = when(
        last_win.isNotNull() & last_loss.isNotNull(), least(last_win, last_loss)
    )
    return (
        _get_yearly_team_results(entries)
        .groupBy(*_CLUB_YEAR)
        .agg(earliest.alias("earliest"))
    )


def _get_trailing_games(
    ledger_entries: DataFrame, affected_years: DataFrame
) -> DataFrame:
    """Return the non-retracted games of each affected team-year, on or after its ``earliest`` date."""
    team_games = join_lookup(
        _get_yearly_team_results(ledger_entries), affected_years, _CLUB_YEAR, "inner"
    )
    return consolidate_entries(
        team_games.filter("earliest IS NULL OR game_date >= earliest").drop("earliest")
    )


def _summarize_affected_years(
    streaks: DataFrame, affected_years: DataFrame
) -> DataFrame:
    """Return summaries of the affected years in the stored row format, with a null ``batch``."""
    # Every affected year also gets a row with no streak, so the stored summary is replaced even if
    # all games of that year were retracted.
    summary = struct(*streaks.drop("lg", "team").columns)
    return streaks.unionByName(affected_years, allowMissingColumns=True).select(
        *_CLUB, array(summary).alias("years"), lit(None).cast("bigint").alias("batch")
    )


def _get_yearly_team_results(entries: DataFrame) -> DataFrame:
    team_games = club_games(entries).withColumn("year", year("game_date"))
    return team_games.select(*_CLUB_YEAR, *GAME_ORDER, "won", "weight")


def _merge_yearly_streaks(rows: DataFrame, batch: int) -> DataFrame:
    """Upsert the changed yearly summaries (null ``batch``) and derive each team's current streak."""
    return (
        rows.groupBy(*_CLUB)
        .agg(
            expr("flatten(collect_list(if(batch IS NULL, years, NULL))) AS changed"),
            expr("flatten(collect_list(if(batch IS NULL, NULL, years))) AS stored"),
        )
        .selectExpr(
            "*",
            "filter(stored, y -> NOT array_contains(changed.year, y.year)) AS kept",
            "sort_array(concat(kept, filter(changed, y -> y.games > 0)), false) AS years",
            "get(years, 0) AS latest",
            """filter(years, (y, later) -> y.won = latest.won
                AND forall(slice(years, 1, later), l -> l.unbroken AND l.won = y.won)) AS run""",
        )
        .selectExpr(
            *(*_CLUB, "years", f"{batch}L AS batch", "latest.won"),
            "aggregate(run.games, 0L, (total, games) -> total + games) AS games",
            "array_min(run.start_date) AS start_date",
            *("latest.last_date", "latest.last_game_id"),
        )
    )
