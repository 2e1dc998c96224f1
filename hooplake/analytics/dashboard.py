"""Aggregates and distributions for the dashboard's season, team and position filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hooplake.analytics.players import HEADLINE_STATS, filter_identified_stints
from hooplake.functions.measures import paired_sum
from hooplake.operators.joins import join_lookup

FILTERS = {"season": "all_seasons", "team": "all_teams", "pos": "all_positions"}
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

_RATIOS = {"x3p_percent": ("x3p", "x3pa"), "x3p_attempt_share": ("x3pa", "fga")}


def aggregate_by_filters(stints: DataFrame) -> DataFrame:
    """Compute exact totals for every filter combination.

    The ``all_*`` flags distinguish an unset filter from a null value.
    """
    aggs = {"stints": count("*"), "pts": F.sum("pts")}
    for name, (num, denom) in _RATIOS.items():
        aggs |= {
            f"{name}_part": paired_sum(num, denom),
            f"{name}_whole": paired_sum(denom, num),
        }
    base_totals = stints.groupBy(*FILTERS).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    flags = [(grouping(name) == 1).alias(flag) for name, flag in FILTERS.items()]
    totals = base_totals.cube(*FILTERS).agg(
        *flags, *[F.sum(name).alias(name) for name in aggs]
    )
    join_keys = [*FILTERS.values(), *FILTERS]
    ratio_exprs = [
        f"try_divide({name}_part, {name}_whole) AS {name}" for name in _RATIOS
    ]
    return join_lookup(totals, _count_distinct_players(stints), join_keys).selectExpr(
        *join_keys, "stints", "nvl(players, 0) AS players", "pts", *ratio_exprs
    )


def _count_distinct_players(stints: DataFrame) -> DataFrame:
    """Count distinct players for each filter combination.

    A plain cube would shuffle every stint eight times. Collecting seasons into a set needs only one
    row per player, team and position, and identical season sets are exploded only once.
    """
    group_cols = ["all_teams", "all_positions", "team", "pos"]
    grouping_sets = [
        ["player_id", *cols] for cols in (["team", "pos"], ["team"], ["pos"], [])
    ]
    season_set_counts = (
        filter_identified_stints(stints)
        .groupingSets(grouping_sets, "player_id", "team", "pos")
        .agg(
            *[(grouping(name) == 1).alias(FILTERS[name]) for name in ("team", "pos")],
            sort_array(collect_set("season")).alias("played"),
        )
        .groupBy(*group_cols, "played")
        .count()
    )
    return (
        season_set_counts.withColumn(
            "season", explode(array_append("played", lit(None).cast("int")))
        )
        .groupBy(col("season").isNull().alias("all_seasons"), "season", *group_cols)
        .agg(F.sum("count").alias("players"))
    )


def approx_distinct_players(stints: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct players per season and team, per season, per team and overall.

    A single scan builds a HyperLogLog sketch of ``2 ** precision`` registers per season and team
    (a standard error of 0.8% by default). The rollups merge those sketches.
    """
    sketches = (
        filter_identified_stints(stints)
        .groupBy("season", "team")
        .agg(
            count("*").alias("stints"),
            hll_sketch_agg(xxhash64("player_id"), precision).alias("sketch"),
        )
    )
    return sketches.cube("season", "team").agg(
        F.sum("stints").alias("stints"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("players"),
    )


def approx_stat_quantiles(
    stints: DataFrame,
    stats: Sequence[str] = (*HEADLINE_STATS, "mp"),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate quantiles of per-game stats by season, with relative rank error ``1 / accuracy``."""
    summaries = []
    for stat in stats:
        value = when(col("g") > 0, col(stat) / col("g"))
        estimates = percentile_approx(value, list(QUANTILES.values()), accuracy)
        summaries.append(
            struct(
                lit(stat).alias("stat"),
                count(value).alias("stints"),
                *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
            )
        )
    return (
        stints.groupBy("season")
        .agg(array(*summaries).alias("summaries"))
        .select("season", inline("summaries"))
        .filter(col("stints") > 0)
    )
