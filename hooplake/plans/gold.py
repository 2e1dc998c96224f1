"""Publish Silver snapshots to the Gold player and team tables.

A single query plan handles any number of seasons. Each write is validated first and overwrites only
the partitions it has rows for, so a partition missing from a later snapshot keeps its last good
rows.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, rand, when

from hooplake.operators.cleansing import (
    cast_player_columns,
    cast_team_columns,
    enforce_schema,
)
from hooplake.operators.filters import (
    distinct_values,
    filter_season_range,
    filter_valid_teams,
    lookup_rows,
    partition_values,
    seasons_until,
)
from hooplake.operators.joins import (
    MOST_HOT_IN_FOLDERS,
    join_lookup_by_partition,
    estimate_hot_keys,
    min_sample_fraction,
)
from hooplake.operators.quality import (
    require_columns,
    require_rows,
    require_schema,
    require_seasons,
    row_counts,
)
from hooplake.operators.trades import (
    filter_combined_rows,
    default_team_count,
    flag_changed_team,
    filter_stint_rows,
)
from hooplake.schemas import (
    COMBINED_MARKERS,
    FIRST_SEASON,
    PLAYERS,
    TEAM_CODES,
    TEAMS,
    Dataset,
)
from hooplake.sources.lake import Lake
from hooplake.sources.readers import scan_snapshot_with_month, scan_if_present
from hooplake.sources.stored_schema import record_schema
from hooplake.sources.writers import SMALL_WRITE_ROWS, overwrite_partitions

DROPPED_ROWS = "dropped_player_rows"


def get_publishable_stints(
    silver: DataFrame,
    seasons: range,
    teams: Iterable[str] = TEAM_CODES,
    markers: Iterable[str] = COMBINED_MARKERS,
) -> DataFrame:
    """Return the typed rows of ``build_player_gold`` without the trade columns or their join."""
    in_range = filter_season_range(cast_player_columns(silver), seasons[0], seasons[-1])
    return filter_valid_teams(filter_stint_rows(in_range, markers), teams)


def build_player_gold(
    silver: DataFrame,
    seasons: range,
    teams: Iterable[str] = TEAM_CODES,
    markers: Iterable[str] = COMBINED_MARKERS,
    hot_players: Collection[str | None] = (),
    census: DataFrame | None = None,
) -> DataFrame:
    """Build Gold players from one snapshot: typed stints for current teams, with a trade flag.

    A missing ``notes`` column is added as null. A ``census`` from ``profile_player_snapshot``
    covers only the default markers.
    """
    stints = default_team_count(
        get_publishable_stints(_ensure_notes_column(silver), seasons, teams, markers)
    )
    keys = _keys(silver if census is None else census, seasons)
    return flag_changed_team(stints, filter_combined_rows(keys, markers), hot_players)


def build_partitioned_player_gold(
    silver: DataFrame,
    seasons: range,
    hot_players: Collection[str | None] = (),
    census: DataFrame | None = None,
) -> DataFrame:
    """Build the same rows as ``build_player_gold``, already partitioned for the write.

    Trades are detected from the key columns alone, so one shuffle of the wide rows serves both the
    trade flag join and the write, regardless of how many players were traded.
    """
    stints = default_team_count(
        get_publishable_stints(_ensure_notes_column(silver), seasons)
    )
    traded = traded_stints(silver, seasons, census).withColumnRenamed(
        "changed_team", "_traded"
    )
    partition_by = PLAYERS.partition_by
    counts = None if census is None else _count_stints(census, seasons, partition_by)
    flagged = join_lookup_by_partition(
        stints, traded, partition_by, "player_id", hot_players, counts
    )
    return flagged.withColumn("changed_team", coalesce("_traded", lit(0))).drop(
        "_traded"
    )


def _ensure_notes_column(silver: DataFrame) -> DataFrame:
    if "notes" in silver.columns:
        return silver
    return silver.withColumn("notes", lit(None).cast("string"))


def traded_stints(
    silver: DataFrame, seasons: range, census: DataFrame | None = None
) -> DataFrame:
    """Return the distinct keys of Gold stints flagged as traded, reading only the key columns."""
    keys = _keys(silver, seasons)
    stints = distinct_values(filter_valid_teams(keys), *PLAYERS.key)
    combined = filter_combined_rows(keys if census is None else _keys(census, seasons))
    return lookup_rows(flag_changed_team(stints, combined), changed_team=1)


def profile_player_snapshot(silver: DataFrame, seasons: range) -> DataFrame:
    """Compute the row counts needed to publish a snapshot, in one pass over its key columns.

    Stints are counted by season and team, and combined rows also by player. To detect skewed player
    keys, a sample is counted again by player and flagged as ``drawn``. Functions that receive this
    profile as ``census`` use it instead of rescanning the snapshot.
    """
    require_columns(silver, PLAYERS.schema.names)
    keys = filter_valid_teams(_keys(silver, seasons), TEAM_CODES + COMBINED_MARKERS)
    in_sample = rand(seed=0) < min_sample_fraction()
    sample_flag = explode(when(in_sample, lit([False, True])).otherwise(lit([False])))
    player_id = when(
        col("drawn") | col("team").isin(*COMBINED_MARKERS), col("player_id")
    )
    exploded = keys.withColumn("drawn", sample_flag).withColumn("player_id", player_id)
    return row_counts(exploded, [*PLAYERS.key, "drawn"])


def _count_stints(
    census: DataFrame, seasons: range, by: Iterable[str], drawn: bool = False
) -> DataFrame:
    """Return the ``count`` of Gold stints per group, limited to the sample if ``drawn`` is set."""
    stints = filter_valid_teams(lookup_rows(census, season=seasons, drawn=drawn))
    return stints.groupBy(*by).agg(F.sum("row_count").alias("count"))


def _keys(silver: DataFrame, seasons: range) -> DataFrame:
    keys = enforce_schema(silver.select(*PLAYERS.key), PLAYERS.subset(*PLAYERS.key))
    return filter_season_range(keys, seasons[0], seasons[-1])


def build_team_gold(silver: DataFrame, seasons: range) -> DataFrame:
    """Build Gold teams from one snapshot by casting its columns and filtering to ``seasons``."""
    return filter_season_range(cast_team_columns(silver), seasons[0], seasons[-1])


def _build_gold(
    silver: DataFrame,
    dataset: Dataset,
    seasons: range,
    rows: int = 0,
    census: DataFrame | None = None,
) -> DataFrame:
    if dataset == TEAMS:
        return build_team_gold(silver, seasons)
    hot_players = _find_skewed_players(silver, seasons, rows, census)
    return build_player_gold(silver, seasons, hot_players=hot_players, census=census)


def _find_skewed_players(
    silver: DataFrame,
    seasons: range,
    rows: int,
    census: DataFrame | None,
    **kwargs: int,
) -> list[str | None]:
    keys = filter_valid_teams(_keys(silver, seasons))
    sample_counts = (
        None
        if census is None
        else _count_stints(census, seasons, ["player_id"], drawn=True)
    )
    return estimate_hot_keys(keys, "player_id", rows, draws=sample_counts, **kwargs)


def _get_publishable_rows(
    silver: DataFrame, dataset: Dataset, seasons: range
) -> DataFrame:
    """Return the rows to count before a write, skipping trade flags as they don't affect counts."""
    df = (
        build_team_gold(silver, seasons)
        if dataset == TEAMS
        else get_publishable_stints(silver, seasons)
    )
    require_schema(df, dataset.schema)
    return df


def require_publishable(
    silver: DataFrame, dataset: Dataset, seasons: range, census: DataFrame | None = None
) -> int:
    """Return the Gold row count, raising if the schema does not match or any season is empty."""
    df = _get_publishable_rows(silver, dataset, seasons)
    table_name = f"Gold {dataset.name}"
    if census is None:
        return require_rows(df, seasons, table_name)
    season_counts = dict(_count_stints(census, seasons, ["season"]).collect())
    return require_seasons(season_counts, seasons, table_name)


def write_gold(
    silver: DataFrame,
    dataset: Dataset,
    path: str,
    seasons: range,
    rows: int,
    census: DataFrame | None = None,
) -> None:
    """Build and write validated seasons. ``rows`` is the row count upper bound from validation.

    Small tables skip the overhead of one task per output partition. The row count affects only the
    query plan, never the result.
    """
    cluster_by_partition = dataset == PLAYERS and rows > SMALL_WRITE_ROWS
    if cluster_by_partition:
        hot_players = _find_skewed_players(
            silver, seasons, rows, census, most=MOST_HOT_IN_FOLDERS
        )
        curated = build_partitioned_player_gold(silver, seasons, hot_players, census)
    else:
        curated = _build_gold(silver, dataset, seasons, rows, census)
    record_schema(silver.sparkSession, path, curated.schema)
    overwrite_partitions(
        curated, path, dataset.partition_by, rows, clustered=cluster_by_partition
    )


def publish_gold(
    silver: DataFrame, dataset: Dataset, gold_path: str, seasons: range
) -> int:
    """Validate, transform and write one snapshot, and return the number of rows written."""
    row_count = require_publishable(silver, dataset, seasons)
    write_gold(silver, dataset, gold_path, seasons, row_count)
    return row_count


def backfill_gold(
    spark: SparkSession,
    dataset: Dataset,
    silver_path: str,
    gold_path: str,
    month: str | None = None,
    first: int = FIRST_SEASON,
    last: int | None = None,
) -> int:
    """Rebuild seasons ``first`` to ``last`` of a Gold table from one month, by default the latest.

    ``last`` defaults to that month's year. If any of the seasons would be empty, the job fails and
    writes nothing.
    """
    month, silver = scan_snapshot_with_month(spark, silver_path, month, dataset)
    return publish_gold(silver, dataset, gold_path, seasons_until(month, first, last))


def publish_season(
    spark: SparkSession,
    dataset: Dataset,
    season: int | str,
    silver_path: str,
    gold_path: str,
    month: str | None = None,
) -> int:
    """Publish a single season of a Gold table."""
    return backfill_gold(
        spark, dataset, silver_path, gold_path, month, int(season), int(season)
    )


def publish_partial(
    silver: DataFrame, dataset: Dataset, gold_path: str, seasons: range
) -> int:
    """Publish a snapshot like ``publish_gold``, but skip missing seasons instead of failing."""
    row_count = _get_publishable_rows(silver, dataset, seasons).count()
    write_gold(silver, dataset, gold_path, seasons, row_count)
    return row_count


def publish_each_month(
    snapshots: DataFrame, dataset: Dataset, gold_path: str, seasons: range
) -> DataFrame:
    """Publish a series of partial snapshots, oldest first, and return the resulting Gold table.

    Each row records its ``source_month``, which identifies partitions that newer snapshots no
    longer cover.
    """
    renamed = snapshots.withColumnRenamed("ingest_date", "source_month")
    for month in partition_values(renamed, "source_month"):
        publish_partial(
            lookup_rows(renamed, source_month=month), dataset, gold_path, seasons
        )
    schema = _build_gold(renamed, dataset, seasons).schema
    return scan_if_present(snapshots.sparkSession, gold_path, schema)


def row_outcome(seasons: range) -> Column:
    """Label a Silver player row as ``published`` or with the reason the Gold job drops it."""
    season, team = col("season"), col("team")
    return (
        when(season.isNull(), "season_missing")
        .when(~season.between(seasons[0], seasons[-1]), "season_out_of_range")
        .when(team.isNull(), "team_missing")
        .when(team.isin(*COMBINED_MARKERS), "combined_row")
        .when(~team.isin(*TEAM_CODES), "unknown_team")
        .otherwise("published")
    )


def audit_row_outcomes(snapshots: DataFrame, lake: Lake, seasons: range) -> DataFrame:
    """Quarantine the player rows that Gold drops, as stored, and count each month's outcomes."""
    labelled = snapshots.withColumn("outcome", row_outcome(seasons))
    dropped = labelled.filter(col("outcome") != "published")
    overwrite_partitions(dropped, lake.quarantine(DROPPED_ROWS), ["ingest_date"])
    return (
        cast_player_columns(labelled)
        .groupBy("ingest_date", "outcome")
        .agg(count("*").alias("row_count"), F.sum("pts").alias("pts"))
    )
