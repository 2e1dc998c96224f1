"""Team tables and trends built on the latest team snapshot and the game feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hooplake.analytics import games, teams
from hooplake.plans import marts
from hooplake.queries import inputs
from hooplake.queries.inputs import GAME_CTES, IN_SEASONS, SEASONS, TEAM_CTES, sql_ratio
from hooplake.sources.lake import Lake


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's win percentage and game-weighted ratings since 2016."""
    return teams.team_ratings(inputs.load_teams(spark, data_dir))


TEAM_RATINGS_SQL = f"""
    WITH {TEAM_CTES}
    SELECT *, o_rtg - d_rtg AS net_rtg FROM (
        SELECT lg, abbreviation, count(DISTINCT season) AS seasons,
            (sum(w) FILTER (l IS NOT NULL))::BIGINT AS w,
            (sum(l) FILTER (w IS NOT NULL))::BIGINT AS l,
            {sql_ratio("w", "w::BIGINT + l")} AS win_percent,
            {sql_ratio("o_rtg * g", "g")} AS o_rtg, {sql_ratio("d_rtg * g", "g")} AS d_rtg
        FROM clubs GROUP BY lg, abbreviation
    )
"""


def team_scoring_trend(
    spark: SparkSession, data_dir: str, last_n: int = 10
) -> DataFrame:
    """Return each team's points per game for the most recent seasons."""
    return teams.team_scoring_trend(inputs.load_teams(spark, data_dir), last_n)


TEAM_SCORING_TREND_SQL = f"""
    WITH {TEAM_CTES}
    SELECT lg, abbreviation, season, max(team) AS team, avg(pts_per_game) AS pts_per_game
    FROM clubs WHERE season IN (SELECT DISTINCT season FROM teams ORDER BY season DESC LIMIT 10)
    GROUP BY ALL
"""


def winning_season_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's streaks of winning and non-winning seasons."""
    return teams.winning_season_streaks(inputs.load_teams(spark, data_dir))


WINNING_SEASON_STREAKS_SQL = f"""
    WITH {TEAM_CTES},
    records AS (
        SELECT lg, abbreviation, season, sum(w) > sum(l) AS winning
        FROM clubs WHERE w IS NOT NULL AND l IS NOT NULL GROUP BY ALL
    ),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY lg, abbreviation ORDER BY season)
            - row_number() OVER (PARTITION BY lg, abbreviation, winning ORDER BY season) AS run
        FROM records
    )
    SELECT lg, abbreviation, min(season) AS first_season, max(season) AS last_season,
        winning, count(*) AS seasons
    FROM runs GROUP BY lg, abbreviation, winning, run
"""


def playoff_team_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare playoff and non-playoff teams on ratings, pace and three-point attempt rate."""
    return teams.playoff_team_profile(inputs.load_teams(spark, data_dir))


PLAYOFF_TEAM_PROFILE_SQL = f"""
    WITH {TEAM_CTES}
    SELECT season, playoffs, count(*) AS team_rows, avg(o_rtg) AS o_rtg, avg(d_rtg) AS d_rtg,
        avg(pace) AS pace, avg(x3p_ar) AS x3p_ar, avg(pts_per_game) AS pts_per_game,
        median(n_rtg) AS median_n_rtg
    FROM teams WHERE abbreviation IS NOT NULL GROUP BY ALL
"""


def win_loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all winning and losing streaks for each team and season."""
    return games.club_streaks(inputs.load_game_reports(spark, data_dir))


WIN_LOSS_STREAKS_SQL = f"""
    WITH {GAME_CTES},
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY lg, season, team ORDER BY game_date, game_id)
            - row_number() OVER (PARTITION BY lg, season, team, won ORDER BY game_date, game_id)
            AS run
        FROM sides
    )
    SELECT lg, season, team,
        row_number() OVER (
            PARTITION BY lg, season, team ORDER BY min((game_date, game_id))
        )::INTEGER AS streak_no,
        won, min(game_date) AS start_date, max(game_date) AS end_date, count(*) AS games
    FROM runs GROUP BY lg, season, team, won, run
"""


def team_performance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each team's standing, longest streaks and ratings per season."""
    reports_df = inputs.load_game_reports(spark, data_dir)
    gold_teams_df = inputs.load_teams(spark, data_dir)
    return marts.publish_team_performance(
        reports_df, gold_teams_df, Lake.temporary(spark), SEASONS
    )


TEAM_PERFORMANCE_TABLE_SQL = f"""
    WITH {TEAM_CTES},
    records AS (
        SELECT lg, season, team,
            sum(if(won, games, 0))::BIGINT AS wins, sum(if(won, 0, games))::BIGINT AS losses,
            rank() OVER (PARTITION BY lg, season ORDER BY wins DESC)::INTEGER AS place,
            max(if(won, games, 0)) AS longest_win_streak,
            max(if(won, 0, games)) AS longest_loss_streak
        FROM ({WIN_LOSS_STREAKS_SQL}) WHERE {IN_SEASONS} GROUP BY lg, season, team
    ),
    ratings AS (
        SELECT lg, season, abbreviation AS team, avg(o_rtg) AS o_rtg, avg(d_rtg) AS d_rtg
        FROM clubs GROUP BY lg, season, abbreviation
    )
    FROM records LEFT JOIN ratings USING (lg, season, team)
"""


def team_rolling_form(spark: SparkSession, data_dir: str, span: int = 5) -> DataFrame:
    """Compute each team's wins, scoring and net rating over a rolling window of games."""
    return games.rolling_form(inputs.load_game_reports(spark, data_dir), span)


TEAM_ROLLING_FORM_SQL = f"""
    WITH {GAME_CTES}
    SELECT game_id, team, lg, season, game_date,
        count(*) OVER recent AS games, count(*) FILTER (won) OVER recent AS wins,
        avg(own) OVER recent AS pts_per_game,
        100 * sum(own - other) FILTER (possessions > 0) OVER recent
            / sum(possessions) FILTER (possessions > 0) OVER recent AS net_rtg
    FROM sides
    WINDOW recent AS (PARTITION BY lg, season, team ORDER BY game_date, game_id ROWS 4 PRECEDING)
"""


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record for each pair of teams in a league."""
    return games.head_to_head(inputs.load_game_reports(spark, data_dir))


HEAD_TO_HEAD_SQL = f"""
    WITH {GAME_CTES},
    meetings AS (
        SELECT *, least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
            (home_pts::BIGINT - away_pts) * if(home_team < away_team, 1, -1) AS margin
        FROM games
    )
    SELECT lg, team_a, team_b, count(*) AS games,
        count(*) FILTER (margin > 0) AS a_wins, count(*) FILTER (margin < 0) AS b_wins,
        avg(margin) AS a_margin, max(game_date) AS last_date,
        last(if(margin > 0, team_a, team_b) ORDER BY game_date, game_id) AS last_winner
    FROM meetings GROUP BY ALL
"""
