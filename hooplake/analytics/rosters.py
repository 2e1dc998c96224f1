"""Roster analytics: trades, continuity and teammate networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    substr,
    try_divide,
    when,
    zeroifnull,
)

from hooplake.analytics.players import filter_identified_stints
from hooplake.operators.cleansing import drop_missing
from hooplake.operators.components import connected_components
from hooplake.operators.joins import join_lookup
from hooplake.operators.trades import PLAYER_SEASON
from hooplake.sources.storage import materialize


def trade_team_pairs(stints: DataFrame) -> DataFrame:
    """Count the traded players shared by each pair of team codes in each season.

    Gold has thirty codes, which bounds the size of a player's team set. Players with the same set
    are aggregated before it is exploded into pairs.
    """
    team_set_counts = (
        stints.filter(col("changed_team") == 1)
        .groupBy(*PLAYER_SEASON)
        .agg(sort_array(collect_set("team")).alias("teams"))
        .groupBy("season", "teams")
        .count()
    )
    remaining_teams = F.slice("teams", col("index") + 2, size("teams"))
    return (
        team_set_counts.select("*", posexplode("teams").alias("index", "team_a"))
        .withColumn("team_b", explode(remaining_teams))
        .groupBy("season", "team_a", "team_b")
        .agg(F.sum("count").alias("players"))
    )


def roster_continuity(stints: DataFrame) -> DataFrame:
    """Compute each club's share of minutes played by players returning from the previous season."""
    tenure_window = Window.partitionBy("lg", "team", "player_id").orderBy("season")
    is_returning = col("returning")
    returning_mp = F.sum(when(is_returning, col("mp")).otherwise(0.0))
    return (
        drop_missing(stints, ["player_id", "lg"])
        .groupBy("lg", "team", "player_id", "season")
        .agg(zeroifnull(F.sum("mp")).alias("mp"))
        .withColumn("returning", lag("season").over(tenure_window) == col("season") - 1)
        .groupBy("lg", "team", "season")
        .agg(
            count("*").alias("players"),
            count_if(is_returning).alias("returning_players"),
            try_divide(returning_mp, F.sum("mp")).alias("returning_share"),
        )
    )


def teammate_networks(stints: DataFrame) -> DataFrame:
    """Find the connected components of the teammate graph, labelled by their smallest player id.

    The graph is bipartite (players link to rosters, not to each other), with one edge per stint.
    """
    player_node = concat(lit("p"), "player_id")
    roster_node = concat_ws(" ", lit("r"), "season", "team", "lg")
    identified_stints = filter_identified_stints(stints)
    # A stint with a null league gets a self-loop instead of a roster edge, so its player is kept.
    edges = identified_stints.select(
        "lg",
        player_node.alias("a"),
        when(col("lg").isNull(), player_node).otherwise(roster_node).alias("b"),
    )
    members = materialize(
        connected_components(edges.distinct(), locality="lg")
        .filter(col("node").startswith("p"))
        .select(substr("node", lit(2)).alias("player_id"), "component"),
        "members",
    )
    networks = (
        join_lookup(
            identified_stints.select("player_id", "lg").distinct(),
            members,
            ["player_id"],
        )
        .groupBy("component")
        .agg(
            F.min("player_id").alias("network_id"),
            count_distinct("player_id").alias("players"),
            count_distinct("lg").alias("leagues"),
        )
    )
    return join_lookup(members, networks, ["component"]).drop("component")
