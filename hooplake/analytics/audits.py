"""Data quality reports to review before publishing a Silver snapshot."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    lower,
    map_from_entries,
    size,
    struct,
    try_element_at,
    when,
)

from hooplake.operators.cleansing import cast_player_columns, drop_missing
from hooplake.operators.joins import join_lookup
from hooplake.operators.quality import check_rules, row_counts
from hooplake.schemas import COMBINED_MARKERS, TEAM_CODES

# Absolute tolerance for comparing totals that should be equal.
SHOOTING_PERCENT_TOLERANCE = 0.001


def season_row_report(
    snapshots: DataFrame, seasons: range, teams: Iterable[str] | None = None
) -> DataFrame:
    """Count rows per snapshot and season, optionally restricted to ``teams``.

    An empty season blocks a refresh.
    """
    is_publishable = col("season").isin(*seasons)
    if teams is not None:
        is_publishable &= col("team").isin(*teams)
    # Null out the season instead of filtering, so months with no publishable rows are reported too.
    season = when(is_publishable, col("season"))
    counts = row_counts(
        snapshots.withColumn("season", season), ["ingest_date", "season"]
    )
    entries = collect_list(
        when(col("season").isNotNull(), struct("season", "row_count"))
    )
    row_count = coalesce(try_element_at("filled", "season"), lit(0))
    return (
        counts.groupBy("ingest_date")
        .agg(map_from_entries(entries).alias("filled"))
        .withColumn("season", explode(lit(list(seasons))))
        .select(
            "ingest_date",
            "season",
            row_count.alias("row_count"),
            (row_count > 0).alias("passed"),
            (size("filled") == len(seasons)).alias("month_passed"),
        )
    )


def team_code_census(snapshots: DataFrame) -> DataFrame:
    """Profile the team codes in each snapshot to show what the team filter would drop."""
    team = col("team")
    kind = (
        when(team.isNull(), "missing")
        .when(team.isin(*COMBINED_MARKERS), "combined")
        .when(team.isin(*TEAM_CODES), "current")
        .otherwise("unknown")
    )
    return snapshots.groupBy("ingest_date", "team").agg(
        kind.alias("kind"),
        count("*").alias("row_count"),
        count_distinct("player_id").alias("players"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )


def stat_rule_violations(snapshots: DataFrame) -> DataFrame:
    """Count the player rows in each snapshot that violate box score consistency rules."""

    def matches_sum(total_col: str, sum_expr: str) -> Column:
        return F.abs(col(total_col) - expr(sum_expr)) <= SHOOTING_PERCENT_TOLERANCE

    rules = {
        "fg_sum": matches_sum("fg", "x2p + x3p"),
        "fga_sum": matches_sum("fga", "x2pa + x3pa"),
        "pts_sum": matches_sum("pts", "2 * x2p + 3 * x3p + ft"),
        "trb_sum": matches_sum("trb", "orb + drb"),
        "fg_within_attempts": expr("fg <= fga"),
        "x3p_within_attempts": expr("x3p <= x3pa"),
        "starts_within_games": expr("gs <= g"),
        "minutes_not_negative": expr("mp >= 0"),
    }
    return check_rules(cast_player_columns(snapshots), rules, by=["ingest_date"])


def recover_player_ids(snapshot: DataFrame) -> DataFrame:
    """Return rows with a null player id, matched to known ids by league and lowercased name.

    ``candidates`` counts the matching ids; ``recovered_id`` is set only if there is exactly one.
    """
    normalized = snapshot.withColumn("_name", lower("player"))
    id_lookup = (
        drop_missing(normalized, ["player_id", "lg", "player"])
        .groupBy("lg", "_name")
        .agg(
            count_distinct("player_id").alias("candidates"),
            F.min("player_id").alias("recovered_id"),
        )
    )
    return (
        join_lookup(
            normalized.filter(col("player_id").isNull()), id_lookup, ["lg", "_name"]
        )
        .withColumn("candidates", coalesce("candidates", lit(0)))
        .withColumn("recovered_id", when(col("candidates") == 1, col("recovered_id")))
        .drop("_name")
    )
