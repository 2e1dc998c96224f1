"""Player tables and dashboard queries built on Gold stints from the latest snapshot."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.analytics import dashboard, pace, players, rosters
from hooplake.operators.cleansing import cast_player_columns
from hooplake.operators.filters import lookup_rows
from hooplake.operators.trades import filter_combined_rows, extract_team_count
from hooplake.plans import marts
from hooplake.plans.gold import build_player_gold, traded_stints
from hooplake.queries import inputs
from hooplake.queries.inputs import (
    IS_COMBINED,
    LAST_FULL_SEASON,
    PLAYER_CTES,
    SEASONS,
    TEAM_CTES,
    sql_ratio,
)
from hooplake.sources.lake import Lake


def _sql_per_game(*stats: str) -> str:
    return ", ".join(f"{sql_ratio(stat, 'g')} AS {stat}_per_game" for stat in stats)


_FG = f"{sql_ratio('fg', 'fga')} AS fg_percent"
_X2P = f"{sql_ratio('x2p', 'x2pa')} AS x2p_percent"
_X3P = f"{sql_ratio('x3p', 'x3pa')} AS x3p_percent"
_FT = f"{sql_ratio('ft', 'fta')} AS ft_percent"
_E_FG = f"{sql_ratio('fg + 0.5 * x3p', 'fga')} AS e_fg_percent"


def player_season_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-game averages for every player and season."""
    return marts.publish_season_averages(
        inputs.load_stints(spark, data_dir), Lake.temporary(spark)
    )


PLAYER_SEASON_AVERAGES_SQL = f"""
    WITH {PLAYER_CTES}
    SELECT player_id, season, count(*) AS stints, sum(g)::BIGINT AS g,
        {_sql_per_game("pts", "trb", "ast", "stl", "blk", "tov", "mp")}
    FROM known_stints GROUP BY player_id, season
"""


def player_career_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each player's career totals and averages per season and per game."""
    return marts.publish_career_stats(
        inputs.load_stints(spark, data_dir), Lake.temporary(spark)
    )


PLAYER_CAREER_STATS_SQL = f"""
    WITH {PLAYER_CTES}
    SELECT player_id, min(season) AS first_season, max(season) AS last_season,
        count(DISTINCT season) AS seasons,
        sum(g)::BIGINT AS g, sum(pts) AS pts, sum(trb) AS trb, sum(ast) AS ast,
        sum(pts) / seasons AS pts_per_season, sum(trb) / seasons AS trb_per_season,
        sum(ast) / seasons AS ast_per_season, {_sql_per_game("pts", "trb", "ast")}
    FROM known_stints GROUP BY player_id
"""


def player_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the player dimension with each player's name, primary position and teams."""
    return marts.publish_player_dimension(
        inputs.load_stints(spark, data_dir), Lake.temporary(spark)
    )


PLAYER_DIMENSION_SQL = f"""
    WITH {PLAYER_CTES}
    SELECT player_id,
        first(player ORDER BY season DESC, player DESC) FILTER (player IS NOT NULL) AS player,
        count(DISTINCT player) AS name_variants,
        first(pos ORDER BY uses DESC, pos) AS main_pos,
        string_agg(DISTINCT team, ',' ORDER BY team) AS teams,
        count(DISTINCT lg) AS leagues, max(season) AS last_season
    FROM (SELECT *, count(pos) OVER (PARTITION BY player_id, pos) AS uses FROM known_stints)
    GROUP BY player_id
"""


def shooting_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute season and career shooting percentages for each player."""
    return players.season_and_career_shooting(inputs.load_stints(spark, data_dir))


SHOOTING_PERCENTAGES_SQL = f"""
    WITH {PLAYER_CTES}
    SELECT player_id, if(season IS NULL, 'career', 'season') AS span, season,
        {_FG}, {_X2P}, {_X3P}, {_FT}, {_E_FG}
    FROM known_stints GROUP BY player_id, ROLLUP (season)
"""


def top_scorers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top k scorers since 2016 without double-counting traded players."""
    return players.top_scorers(inputs.load_stints(spark, data_dir), k=k)


TOP_SCORERS_SQL = f"""
    WITH {PLAYER_CTES}
    SELECT row_number() OVER (ORDER BY sum(pts) DESC, player_id)::INTEGER AS place,
        player_id, max(player) AS player, sum(pts) AS pts, count(DISTINCT season) AS seasons
    FROM known_stints WHERE pts IS NOT NULL GROUP BY player_id QUALIFY place <= 10
"""


def top_three_point_shooters(
    spark: SparkSession, data_dir: str, k: int = 10, min_attempts: float = 1
) -> DataFrame:
    """Return the top k players by three-point percentage."""
    return players.top_three_point_shooters(
        inputs.load_stints(spark, data_dir), k, min_attempts
    )


TOP_THREE_POINT_SHOOTERS_SQL = f"""
    WITH {PLAYER_CTES},
    careers AS (
        SELECT player_id, max(player) AS player, sum(x3p) AS x3p, sum(x3pa) AS x3pa, {_X3P}
        FROM known_stints WHERE x3p IS NOT NULL AND x3pa IS NOT NULL GROUP BY player_id
    )
    SELECT row_number() OVER (ORDER BY x3p_percent DESC, player_id)::INTEGER AS place, *
    FROM careers WHERE x3pa >= 1 QUALIFY place <= 10
"""


def compare_players(
    spark: SparkSession,
    data_dir: str,
    player_ids: Collection[str] | None = None,
    seasons: Collection[int] | None = (2023, 2024, 2025),
    teams: Collection[str] | None = ("BOS", "LAL", "MIA"),
) -> DataFrame:
    """Compare per-game averages and shooting percentages, filtered by player, season and team."""
    return players.compare_players(
        inputs.load_stints(spark, data_dir), player_ids, seasons, teams
    )


COMPARE_PLAYERS_SQL = f"""
    WITH {PLAYER_CTES}
    SELECT player_id, sum(g)::BIGINT AS g, {_sql_per_game("pts", "trb", "ast")},
        {_FG}, {_X3P}, {_FT}, {_E_FG}
    FROM known_stints WHERE season IN (2023, 2024, 2025) AND team IN ('BOS', 'LAL', 'MIA')
    GROUP BY player_id
"""


def season_team_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top k players in points, rebounds and assists for each season and team."""
    return players.season_team_leaders(inputs.load_stints(spark, data_dir), k=k)


SEASON_TEAM_LEADERS_SQL = f"""
    WITH {PLAYER_CTES}
    SELECT season, team, stat,
        row_number() OVER (
            PARTITION BY season, team, stat ORDER BY sum(amount) DESC, player_id
        )::INTEGER AS place,
        player_id, sum(amount) AS total
    FROM known_stints UNPIVOT (amount FOR stat IN (pts, trb, ast))
    GROUP BY season, team, stat, player_id QUALIFY place <= 10
"""


def player_season_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's season scoring, season-over-season change and running total."""
    return players.player_season_progression(inputs.load_stints(spark, data_dir))


PLAYER_SEASON_PROGRESSION_SQL = f"""
    WITH {PLAYER_CTES},
    seasons AS (
        SELECT player_id, season, sum(pts) AS pts, sum(pts) / sum(g) AS pts_per_game
        FROM known_stints WHERE pts IS NOT NULL AND g IS NOT NULL
        GROUP BY player_id, season HAVING sum(g) > 0
    )
    SELECT own.*, max(earlier.season) AS previous_season,
        own.pts_per_game - arg_max(earlier.pts_per_game, earlier.season) AS pts_per_game_change,
        own.pts + coalesce(sum(earlier.pts), 0) AS career_pts,
        coalesce(own.pts_per_game > max(earlier.pts_per_game), true) AS career_best
    FROM seasons own
    LEFT JOIN seasons earlier ON earlier.player_id = own.player_id AND earlier.season < own.season
    GROUP BY own.player_id, own.season, own.pts, own.pts_per_game
"""


def player_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's season percentile ranks for points, rebounds and assists per game."""
    return players.player_percentile_ranks(inputs.load_stints(spark, data_dir))


PLAYER_PERCENTILE_RANKS_SQL = f"""
    WITH {PLAYER_CTES},
    averages AS (
        SELECT player_id, season, {_sql_per_game("pts", "trb", "ast")}
        FROM known_stints WHERE g + pts + trb + ast IS NOT NULL
        GROUP BY player_id, season HAVING sum(g) > 0
    )
    SELECT *,
        cume_dist() OVER (PARTITION BY season ORDER BY pts_per_game) AS pts_percentile,
        cume_dist() OVER (PARTITION BY season ORDER BY trb_per_game) AS trb_percentile,
        cume_dist() OVER (PARTITION BY season ORDER BY ast_per_game) AS ast_percentile
    FROM averages
"""


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate player counts, points and three-point rates per dashboard filter combination."""
    return dashboard.aggregate_by_filters(inputs.load_stints(spark, data_dir))


DASHBOARD_FILTER_TOTALS_SQL = f"""
    WITH {PLAYER_CTES}
    SELECT grouping(season) = 1 AS all_seasons, grouping(team) = 1 AS all_teams,
        grouping(pos) = 1 AS all_positions, season, team, pos,
        count(*) AS stints, count(DISTINCT player_id) AS players, sum(pts) AS pts,
        {_X3P}, {sql_ratio("x3pa", "fga")} AS x3p_attempt_share
    FROM stints GROUP BY CUBE (season, team, pos) HAVING count(*) > 0
"""


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct player counts by season and team, including totals."""
    return dashboard.approx_distinct_players(inputs.load_stints(spark, data_dir))


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of per-game statistics by season for player comparisons."""
    return dashboard.approx_stat_quantiles(inputs.load_stints(spark, data_dir))


def pace_adjusted_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per 100 possessions and usage rate for each player and season."""
    return pace.pace_adjusted_stats(
        inputs.load_stints(spark, data_dir), inputs.load_teams(spark, data_dir)
    )


PACE_ADJUSTED_PLAYER_STATS_SQL = f"""
    WITH {PLAYER_CTES}, {TEAM_CTES},
    rates AS (
        SELECT lg, season, abbreviation AS team, avg(5 * pace / mp_per_game) AS tempo,
            avg(5 * plays / mp_per_game) AS play_rate
        FROM (SELECT *, fga_per_game + 0.44 * fta_per_game + tov_per_game AS plays FROM clubs)
        WHERE plays IS NOT NULL AND pace > 0 AND mp_per_game > 0 GROUP BY lg, season, abbreviation
    )
    SELECT player_id, season, count(*) AS stints, sum(mp * tempo) AS possessions,
        100 * sum(pts) / possessions AS pts_per_100, 100 * sum(trb) / possessions AS trb_per_100,
        100 * sum(ast) / possessions AS ast_per_100,
        sum(fga + 0.44 * fta + tov) / nullif(sum(mp * play_rate), 0) AS usage
    FROM known_stints JOIN rates USING (lg, season, team)
    WHERE mp > 0 AND pts + trb + ast + fga + fta + tov IS NOT NULL
    GROUP BY player_id, season
"""


def player_lookup(
    spark: SparkSession,
    data_dir: str,
    player_id: str | None = None,
    team: str | None = None,
) -> DataFrame:
    """Look up Gold rows by player or team; defaults to a player traded in the last full season."""
    silver_df = inputs.read_latest_snapshot(spark, data_dir, "player_totals")
    if player_id is None and team is None:
        traded_df = lookup_rows(
            traded_stints(silver_df, SEASONS), season=LAST_FULL_SEASON
        )
        silver_df = lookup_rows(
            silver_df, player_id=list(traded_df.agg(F.min("player_id")).first())
        )
    matched_df = lookup_rows(
        build_player_gold(lookup_rows(silver_df, player_id=player_id), SEASONS),
        team=team,
    )
    return matched_df.select(
        "player_id", "player", "season", "lg", "team", "g", "pts", "changed_team"
    )


PLAYER_LOOKUP_SQL = f"""
    WITH {PLAYER_CTES}
    SELECT player_id, player, season, lg, team, g, pts, changed_team FROM stints
    WHERE player_id = (
        SELECT min(player_id) FROM stints WHERE season = {LAST_FULL_SEASON} AND changed_team = 1
    )
"""


def traded_player_team_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traded players' combined rows with their actual team counts, which Gold discards."""
    combined_df = filter_combined_rows(
        cast_player_columns(
            inputs.read_latest_snapshot(spark, data_dir, "player_totals")
        )
    )
    team_counts_df = extract_team_count(combined_df)
    return team_counts_df.select(
        "player_id", "player", "season", "team", "team_count", "g", "pts"
    )


TRADED_PLAYER_TEAM_COUNTS_SQL = f"""
    WITH {PLAYER_CTES}
    SELECT player_id, player, season, team, team[1]::INTEGER AS team_count, g, pts
    FROM newest_players WHERE {IS_COMBINED}
"""


def trade_team_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the traded players shared by each pair of teams per season."""
    silver_df = inputs.read_latest_snapshot(spark, data_dir, "player_totals")
    return rosters.trade_team_pairs(traded_stints(silver_df, SEASONS))


TRADE_TEAM_PAIRS_SQL = f"""
    WITH {PLAYER_CTES}
    SELECT season, a.team AS team_a, b.team AS team_b, count(DISTINCT player_id) AS players
    FROM stints a JOIN stints b USING (player_id, season)
    WHERE a.changed_team = 1 AND a.team < b.team GROUP BY ALL
"""


def roster_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's share of minutes played by players returning from the previous season."""
    return rosters.roster_continuity(inputs.load_stints(spark, data_dir))


ROSTER_CONTINUITY_SQL = f"""
    WITH {PLAYER_CTES},
    marked AS (
        SELECT *, EXISTS (
            FROM known_stints earlier
            WHERE earlier.player_id = own.player_id AND earlier.lg = own.lg
                AND earlier.team = own.team AND earlier.season = own.season - 1
        ) AS stayed
        FROM known_stints own WHERE lg IS NOT NULL
    )
    SELECT lg, team, season, count(DISTINCT player_id) AS players,
        count(DISTINCT player_id) FILTER (stayed) AS returning_players,
        coalesce(sum(mp) FILTER (stayed), 0) / nullif(sum(mp), 0) AS returning_share
    FROM marked GROUP BY ALL
"""


def teammate_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph and the leagues each one spans."""
    return rosters.teammate_networks(inputs.load_stints(spark, data_dir))
