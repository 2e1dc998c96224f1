"""Results, streaks and rolling form computed from the game report feed.

Each correction to a game arrives as a new report, and the highest revision supersedes the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    least,
    max_by,
    rank,
    struct,
    when,
)

from hooplake.functions.measures import all_present
from hooplake.operators.cleansing import deduplicate, drop_missing
from hooplake.operators.filters import filter_season_range
from hooplake.operators.joins import join_lookup
from hooplake.operators.sequences import (
    SPLITTING,
    SplitConfig,
    apply_per_sequence,
    win_loss_streaks,
)
from hooplake.schemas import GAMES

LEAGUE_SEASON = ("lg", "season")
CLUB_SEASON = ("lg", "season", "team")
GAME_ORDER = ("game_date", "game_id")


def is_played() -> Column:
    """Return a predicate for complete reports of untied games between two different teams."""
    return (
        all_present("lg", "season", "game_date")
        & (col("home_team") != col("away_team"))
        & (col("home_pts") != col("away_pts"))
    )


def played_games(reports: DataFrame) -> DataFrame:
    """Return the latest revision of each game, unless that revision fails ``is_played``."""
    latest = deduplicate(reports.select(*GAMES.schema.names), GAMES.key, ["revision"])
    return latest.filter(is_played())


def club_games(games: DataFrame) -> DataFrame:
    """Unpivot games to one row per ``team``, with ``opponent``, scores, ``at_home`` and ``won``."""
    stack_expr = """
        stack(2, home_team, away_team, bigint(home_pts), bigint(away_pts), true,
                 away_team, home_team, bigint(away_pts), bigint(home_pts), false)
        AS (team, opponent, pts_for, pts_against, at_home)
    """
    shared_cols = games.drop("home_team", "away_team", "home_pts", "away_pts").columns
    return games.selectExpr(*shared_cols, stack_expr).withColumn(
        "won", expr("pts_for > pts_against")
    )


def _club_reports(reports: DataFrame) -> DataFrame:
    """Return club rows without deduplicating, as an upper bound on each club's game count."""
    return club_games(reports.filter(is_played()))


def club_streaks(reports: DataFrame, splitting: SplitConfig = SPLITTING) -> DataFrame:
    """Return all winning and losing streaks for each club and season."""
    streaks = win_loss_streaks(
        club_games(played_games(reports)),
        CLUB_SEASON,
        GAME_ORDER,
        counted=_club_reports(reports),
        splitting=splitting,
    )
    return streaks.selectExpr(
        *CLUB_SEASON,
        "int(streak_no) AS streak_no",
        "won",
        "start AS start_date",
        "end AS end_date",
        "length AS games",
    )


def closing_runs(sides: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the final winning or losing streak in each group of ``club_games`` rows.

    The streak consists of the games after the last opposite result, so two aggregations find it
    without a sort. ``unbroken`` is true if the streak covers the entire group.
    """
    sort_key = struct(*GAME_ORDER)
    last_win, last_loss = (
        F.max(when(col("won") == won, sort_key)) for won in (True, False)
    )
    has_both = last_win.isNotNull() & last_loss.isNotNull()
    cutoffs = sides.groupBy(*by).agg(
        when(has_both, least(last_win, last_loss)).alias("since")
    )
    is_unbroken = col("since").isNull()
    return (
        join_lookup(sides, cutoffs, by)
        .filter(is_unbroken | (sort_key > col("since")))
        .groupBy(*by, is_unbroken.alias("unbroken"), "won")
        .agg(
            count("*").alias("games"),
            F.min("game_date").alias("start_date"),
            F.max("game_date").alias("last_date"),
            F.max(sort_key)["game_id"].alias("last_game_id"),
        )
    )


def rolling_form(
    reports: DataFrame, span: int = 5, splitting: SplitConfig = SPLITTING
) -> DataFrame:
    """Compute rolling metrics after each game over the club's last ``span`` games that season."""
    has_possessions = col("possessions") > 0

    def build_metrics(window: WindowSpec) -> dict[str, Column]:
        margin = F.sum(when(has_possessions, col("pts_for") - col("pts_against"))).over(
            window
        )
        return {
            "games": count("*").over(window),
            "wins": count_if("won").over(window),
            "pts_per_game": avg("pts_for").over(window),
            "net_rtg": 100
            * margin
            / F.sum(when(has_possessions, col("possessions"))).over(window),
        }

    club_results = club_games(played_games(reports)).drop(
        "revision", "opponent", "at_home"
    )
    return apply_per_sequence(
        club_results,
        CLUB_SEASON,
        GAME_ORDER,
        lambda sequences: sequences.with_trailing(span, build_metrics),
        _club_reports(reports),
        splitting,
    ).select(
        "game_id",
        "team",
        "lg",
        "season",
        "game_date",
        "games",
        "wins",
        "pts_per_game",
        "net_rtg",
    )


def head_to_head(reports: DataFrame) -> DataFrame:
    """Compute head-to-head records from the perspective of the club whose code sorts first."""
    winner = when(col("won"), col("team")).otherwise(col("opponent"))
    return (
        club_games(played_games(reports))
        .filter(col("team") < col("opponent"))
        .groupBy("lg", col("team").alias("team_a"), col("opponent").alias("team_b"))
        .agg(
            count("*").alias("games"),
            count_if("won").alias("a_wins"),
            count_if(~col("won")).alias("b_wins"),
            avg(col("pts_for") - col("pts_against")).alias("a_margin"),
            F.max("game_date").alias("last_date"),
            max_by(winner, struct(*GAME_ORDER)).alias("last_winner"),
        )
    )


def key_by_club_season(teams: DataFrame) -> DataFrame:
    """Give Gold teams the join key of games and stints by setting ``team`` to the team code."""
    return drop_missing(teams.withColumn("team", col("abbreviation")), CLUB_SEASON)


def team_performance(reports: DataFrame, teams: DataFrame, seasons: range) -> DataFrame:
    """Compute the win-loss record, league rank, longest streaks and ratings per club and season."""
    wins = when(col("won"), col("games")).otherwise(0)
    losses = col("games") - wins
    standings_window = Window.partitionBy(*LEAGUE_SEASON).orderBy(F.sum(wins).desc())
    records = (
        filter_season_range(club_streaks(reports), seasons[0], seasons[-1])
        .groupBy(*CLUB_SEASON)
        .agg(
            F.sum(wins).alias("wins"),
            F.sum(losses).alias("losses"),
            rank().over(standings_window).alias("place"),
            F.max(wins).alias("longest_win_streak"),
            F.max(losses).alias("longest_loss_streak"),
        )
    )
    ratings = (
        key_by_club_season(teams)
        .groupBy(*CLUB_SEASON)
        .agg(avg("o_rtg").alias("o_rtg"), avg("d_rtg").alias("d_rtg"))
    )
    return records.join(ratings, list(CLUB_SEASON), "left")
