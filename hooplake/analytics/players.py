"""Player averages, career stats and leaderboards computed from Gold stints.

A traded player's stints are always summed before computing ratios or ranks.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lag,
    lit,
    sort_array,
    try_divide,
    when,
)

from hooplake.functions.measures import (
    all_present,
    per_game,
    seasons_played,
    shooting_ratios,
)
from hooplake.operators.cleansing import drop_missing
from hooplake.operators.distribution import with_percentiles
from hooplake.operators.filters import lookup_rows
from hooplake.operators.ranking import top_k, top_k_per_group
from hooplake.operators.trades import PLAYER_SEASON
from hooplake.schemas import FIRST_SEASON
from hooplake.sources.storage import materialize

HEADLINE_STATS = ("pts", "trb", "ast")


def filter_identified_stints(stints: DataFrame) -> DataFrame:
    """Return the stints that have a player id."""
    return drop_missing(stints, ["player_id"])


def sum_complete_stats(
    stints: DataFrame, by: Sequence[str], stats: Sequence[str]
) -> DataFrame:
    """Sum ``stats`` over the stints that have all of them, so that the sums are comparable.

    Groups with no complete stint have null sums.
    """
    is_complete = all_present(*stats)
    sums = [F.sum(when(is_complete, col(stat))).alias(stat) for stat in stats]
    return filter_identified_stints(stints).groupBy(*by).agg(*sums)


def player_season_averages(stints: DataFrame) -> DataFrame:
    """Compute per-game averages for each player and season."""
    return (
        filter_identified_stints(stints)
        .groupBy(*PLAYER_SEASON)
        .agg(
            count("*").alias("stints"),
            F.sum("g").alias("g"),
            *per_game(*HEADLINE_STATS, "stl", "blk", "tov", "mp"),
        )
    )


def player_career_stats(stints: DataFrame) -> DataFrame:
    """Compute each player's career totals and per-season and per-game averages."""
    seasons = seasons_played()
    return (
        filter_identified_stints(stints)
        .groupBy("player_id")
        .agg(
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            seasons.alias("seasons"),
            *[F.sum(stat).alias(stat) for stat in ("g", *HEADLINE_STATS)],
            *[
                try_divide(F.sum(s), seasons).alias(f"{s}_per_season")
                for s in HEADLINE_STATS
            ],
            *per_game(*HEADLINE_STATS),
        )
    )


def shooting_percentages(
    stints: DataFrame, by: Sequence[str] = PLAYER_SEASON
) -> DataFrame:
    """Compute shooting percentages for each group from summed makes and attempts."""
    return stints.groupBy(*by).agg(*shooting_ratios())


def season_and_career_shooting(stints: DataFrame) -> DataFrame:
    """Compute each player's season and career shooting in one pass; career rows have null season."""
    span = explode(lit(["season", "career"]))
    exploded = filter_identified_stints(stints).withColumn("span", span)
    exploded = exploded.withColumn(
        "season", when(col("span") == "season", col("season"))
    )
    return shooting_percentages(exploded, ["player_id", "span", "season"])


def compare_players(
    stints: DataFrame,
    player_ids: Collection[str] | None = None,
    seasons: Collection[int] | None = None,
    teams: Collection[str] | None = None,
) -> DataFrame:
    """Compute per-player averages and shooting for the dashboard filters; None means no filter."""
    return (
        lookup_rows(
            filter_identified_stints(stints),
            player_id=player_ids,
            season=seasons,
            team=teams,
        )
        .groupBy("player_id")
        .agg(
            F.sum("g").alias("g"),
            *per_game(*HEADLINE_STATS),
            *shooting_ratios("fg_percent", "x3p_percent", "ft_percent", "e_fg_percent"),
        )
    )


def top_scorers(stints: DataFrame, since: int = FIRST_SEASON, k: int = 10) -> DataFrame:
    """Return the top ``k`` players by points from season ``since`` on; the smaller id wins ties."""
    has_points = all_present("pts")
    career_totals = (
        filter_identified_stints(stints)
        .filter(col("season") >= since)
        .groupBy("player_id")
        .agg(
            F.max(when(has_points, col("player"))).alias("player"),
            F.sum("pts").alias("pts"),
            seasons_played(when(has_points, col("season"))).alias("seasons"),
        )
    )
    return top_k(career_totals.filter(has_points), [desc("pts"), "player_id"], k)


def top_three_point_shooters(
    stints: DataFrame, k: int = 10, min_attempts: float = 1
) -> DataFrame:
    """Return the top ``k`` players by three-point percentage with at least ``min_attempts``."""
    is_complete = all_present("x3p", "x3pa")
    career_totals = (
        filter_identified_stints(stints)
        .groupBy("player_id")
        .agg(
            F.max(when(is_complete, col("player"))).alias("player"),
            *[
                F.sum(when(is_complete, col(stat))).alias(stat)
                for stat in ("x3p", "x3pa")
            ],
        )
        .filter(col("x3pa") >= min_attempts)
        .withColumn("x3p_percent", try_divide("x3p", "x3pa"))
    )
    return top_k(career_totals, [desc("x3p_percent"), "player_id"], k)


def season_team_leaders(
    stints: DataFrame, stats: Sequence[str] = HEADLINE_STATS, k: int = 10
) -> DataFrame:
    """Return the top ``k`` players in each stat per season and team code."""
    key_cols = ["season", "team", "player_id"]
    totals = (
        filter_identified_stints(stints)
        .groupBy(*key_cols)
        .agg(*[F.sum(stat).alias(stat) for stat in stats])
        .unpivot(key_cols, list(stats), "stat", "total")
        .filter(all_present("total"))
    )
    leaders = top_k_per_group(
        totals, ["season", "team", "stat"], [desc("total"), "player_id"], k
    )
    return leaders.select("season", "team", "stat", "place", "player_id", "total")


def player_season_progression(stints: DataFrame) -> DataFrame:
    """Compute each player's scoring by season, its change, a running total and a career-best flag.

    Stints are aggregated first, so the windows process one row per player and season.
    """
    career_window = Window.partitionBy("player_id").orderBy("season")
    pts_per_game = col("pts_per_game")
    prev_best = F.max(pts_per_game).over(
        career_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sum_complete_stats(stints, PLAYER_SEASON, ["pts", "g"])
        .filter(col("g") > 0)
        .select(*PLAYER_SEASON, "pts", (col("pts") / col("g")).alias("pts_per_game"))
        .withColumns(
            {
                "previous_season": lag("season").over(career_window),
                "pts_per_game_change": pts_per_game
                - lag(pts_per_game).over(career_window),
                "career_pts": F.sum("pts").over(career_window),
                "career_best": coalesce(pts_per_game > prev_best, lit(True)),
            }
        )
    )


def player_percentile_ranks(
    stints: DataFrame, stats: Sequence[str] = HEADLINE_STATS
) -> DataFrame:
    """Compute percentile ranks (0 to 1) of each player's per-game stats within each season."""
    averages = (
        sum_complete_stats(stints, PLAYER_SEASON, ["g", *stats])
        .filter(col("g") > 0)
        .selectExpr(
            *PLAYER_SEASON, *[f"{stat} / g AS {stat}_per_game" for stat in stats]
        )
    )
    percentile_cols = {f"{stat}_percentile": f"{stat}_per_game" for stat in stats}
    return with_percentiles(
        materialize(averages, "averages"), ["season"], percentile_cols
    )


def player_dimension(stints: DataFrame) -> DataFrame:
    """Build one row per player with the latest name, most frequent position and list of teams."""
    # Unpivot the attributes so that a single aggregation counts the values of all of them.
    attribute_counts = (
        filter_identified_stints(stints)
        .unpivot(
            ["player_id", "season"], ["player", "pos", "team", "lg"], "detail", "value"
        )
        .filter(all_present("value"))
        .groupBy("player_id", "detail", "value")
        .agg(count("*").alias("stints"), F.max("season").alias("season"))
    )

    def when_attribute(attribute: str, expression: str = "value") -> Column:
        return when(col("detail") == attribute, expr(expression))

    return attribute_counts.groupBy("player_id").agg(
        F.max(when_attribute("player", "struct(season, value)"))["value"].alias(
            "player"
        ),
        count(when_attribute("player")).alias("name_variants"),
        F.min(when_attribute("pos", "struct(-stints, value)"))["value"].alias(
            "main_pos"
        ),
        array_join(sort_array(collect_list(when_attribute("team"))), ",").alias(
            "teams"
        ),
        count(when_attribute("lg")).alias("leagues"),
        F.max("season").alias("last_season"),
    )
