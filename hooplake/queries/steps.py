"""Queries that demonstrate each pipeline step by running it in isolation on a full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, substring_index

from hooplake.operators import cleansing, filters, joins, quality, ranking, trades
from hooplake.plans import bronze, gold, silver
from hooplake.queries import inputs
from hooplake.queries.gold import GOLD_TABLES, gold_adhoc_sql
from hooplake.queries.ingest import CLEANED_TABLES, LANDED_FILE
from hooplake.queries.inputs import (
    IN_SEASONS,
    IS_COMBINED,
    IS_CURRENT_TEAM,
    LAST_FULL_SEASON,
    PLAYER_CTES,
    SEASONS,
    TEAM_CTES,
    sql_column,
    sql_latest_snapshot,
    sql_schema_check,
)
from hooplake.schemas import PLAYERS, TEAMS
from hooplake.sources import archives, listing, readers, writers
from hooplake.sources.lake import Lake

_PLAYERS = sql_latest_snapshot("player_totals")
_TEAMS = sql_latest_snapshot("team_seasons")


def _read_latest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_latest_snapshot(spark, data_dir, "player_totals")


def _read_all_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "player_totals")


def _read_latest_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_latest_snapshot(spark, data_dir, "team_seasons")


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all team snapshots with their stored schema."""
    return readers.scan_parquet(spark, inputs.path(data_dir, "team_seasons"))


SCAN_PARQUET_SQL = "FROM team_seasons"


def scan_snapshot(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Read one monthly Silver player snapshot; defaults to the latest."""
    return readers.scan_snapshot(
        spark, inputs.path(data_dir, "player_totals"), month, PLAYERS
    )


SCAN_SNAPSHOT_SQL = f"FROM {_PLAYERS}"


def scan_partition(
    spark: SparkSession, data_dir: str, season: int = SEASONS[-1]
) -> DataFrame:
    """Publish Gold teams and read back one season partition; defaults to the current season."""
    path = Lake.temporary(spark).gold(TEAMS.name)
    gold.publish_gold(_read_latest_teams(spark, data_dir), TEAMS, path, SEASONS)
    return readers.scan_partition(spark, path, TEAMS, season=season)


SCAN_PARTITION_SQL = f"WITH {TEAM_CTES} FROM teams WHERE season = {SEASONS[-1]}"


def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of all readable archives with their sizes and checksums."""
    archives_df = inputs.table(spark, data_dir, "source_archives").select(
        "archive_id", "zip_bytes"
    )
    members_df = archives.expand_archives(archives_df, with_content=False).filter(
        "error IS NULL"
    )
    return members_df.select(
        "archive_id", "member_no", "file_name", "size_bytes", "sha256"
    )


def exclude_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive members that are not excluded from ingestion."""
    return filters.exclude_files(expand_archives(spark, data_dir))


def stamp_ingest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each archive's ingest month from its download timestamp."""
    archives_df = inputs.table(spark, data_dir, "source_archives")
    with_month_df = filters.add_ingest_month(archives_df, "downloaded_at")
    return with_month_df.select("archive_id", "feed", "ingest_date")


STAMP_INGEST_MONTH_SQL = """
    SELECT archive_id, feed,
        strftime(make_timestamp(epoch_us(downloaded_at)), '%Y-%m') AS ingest_date
    FROM source_archives
"""


def land_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all readable archive members to Bronze, even excluded ones, and list its contents."""
    lake = Lake.temporary(spark)
    archives_df = inputs.table(spark, data_dir, "source_archives")
    members_df = archives.expand_archives(
        filters.add_ingest_month(archives_df, "downloaded_at")
    )
    bronze.write_bronze(members_df.filter("error IS NULL"), lake)
    return bronze.read_bronze(spark, lake).select(*LANDED_FILE)


def write_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each team snapshot to its monthly Silver partition and read back the latest."""
    lake = Lake.temporary(spark)
    silver.import_snapshots(inputs.table(spark, data_dir, "team_seasons"), lake, TEAMS)
    return readers.scan_snapshot(spark, lake.silver, None, TEAMS)


WRITE_SILVER_SQL = f"FROM {_TEAMS}"


def latest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently modified Parquet file for each feed, across all layers."""
    objects_df = inputs.table(spark, data_dir, "lake_objects")
    feed_col = substring_index("object_key", "/", 1)
    return listing.latest_file(objects_df.withColumn("feed", feed_col), by=["feed"])


LATEST_FILE_SQL = """
    SELECT split_part(object_key, '/', 1) AS feed, * FROM lake_objects
    WHERE suffix(object_key, '.parquet')
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY last_modified DESC, object_key) = 1
"""


def overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite season partitions with each team snapshot in order, keeping each season's latest."""
    path = Lake.temporary(spark).gold(TEAMS.name)
    snapshots_df = gold.build_team_gold(
        inputs.table(spark, data_dir, "team_seasons"), SEASONS
    )
    for month in filters.partition_values(snapshots_df, "ingest_date"):
        writers.overwrite_partitions(
            filters.filter_month(snapshots_df, month), path, ["season"]
        )
    return readers.scan_if_present(spark, path, snapshots_df.schema)


OVERWRITE_PARTITIONS_SQL = f"""
    WITH {TEAM_CTES} FROM typed_teams WHERE {IN_SEASONS}
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY season)
"""

_POINTS_BY_TEAM = """
    SELECT team, count(*) AS stints, sum(pts) AS pts FROM gold_players
    WHERE season >= :since GROUP BY team
"""


def query_gold(
    spark: SparkSession, data_dir: str, since: int = SEASONS[0]
) -> DataFrame:
    """Query Gold for points by team, binding the dashboard filter value as a SQL parameter."""
    return gold_adhoc_sql(spark, data_dir, _POINTS_BY_TEAM, {"since": since})


QUERY_GOLD_SQL = (
    f"WITH {GOLD_TABLES} {_POINTS_BY_TEAM.replace(':since', str(SEASONS[0]))}"
)


def filter_season(
    spark: SparkSession, data_dir: str, season: int = LAST_FULL_SEASON
) -> DataFrame:
    """Filter all player snapshots to one season."""
    return filters.filter_season(_read_all_players(spark, data_dir), season)


FILTER_SEASON_SQL = f"FROM player_totals WHERE season = {LAST_FULL_SEASON}"


def filter_season_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter all player snapshots to the seasons covered by Gold."""
    return filters.filter_season_range(
        _read_all_players(spark, data_dir), SEASONS[0], SEASONS[-1]
    )


FILTER_SEASON_RANGE_SQL = f"FROM player_totals WHERE {IN_SEASONS}"


def filter_valid_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player rows that have a current team code."""
    return filters.filter_valid_teams(_read_all_players(spark, data_dir))


FILTER_VALID_TEAMS_SQL = f"FROM player_totals WHERE {IS_CURRENT_TEAM}"


def lookup_rows(spark: SparkSession, data_dir: str, team: str = "2TM") -> DataFrame:
    """Look up Silver player rows by team; defaults to the combined rows of two-team players."""
    return filters.lookup_rows(_read_all_players(spark, data_dir), team=team)


LOOKUP_ROWS_SQL = "FROM player_totals WHERE team = '2TM'"


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct team names and codes for each league."""
    snapshots_df = inputs.table(spark, data_dir, "team_seasons")
    return filters.distinct_values(snapshots_df, "lg", "team", "abbreviation")


DISTINCT_VALUES_SQL = "SELECT DISTINCT lg, team, abbreviation FROM team_seasons"


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the n most recent game reports."""
    order_by = [desc("reported_at"), "game_id", "revision"]
    return ranking.preview(inputs.load_game_reports(spark, data_dir), n, order_by)


PREVIEW_SQL = """
    SELECT row_number() OVER (ORDER BY reported_at DESC, game_id, revision)::INTEGER AS row_no, *
    FROM game_reports QUALIFY row_no <= 20
"""


def combined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined rows that aggregate traded players' stints."""
    return trades.filter_combined_rows(_read_all_players(spark, data_dir))


COMBINED_ROWS_SQL = f"FROM player_totals WHERE {IS_COMBINED}"


def stint_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-team stint rows, including those with an unknown team."""
    return trades.filter_stint_rows(_read_all_players(spark, data_dir))


STINT_ROWS_SQL = f"FROM player_totals WHERE NOT {IS_COMBINED}"


def extract_team_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the team count from each combined row across all snapshots."""
    combined_df = trades.filter_combined_rows(
        inputs.table(spark, data_dir, "player_totals")
    )
    return trades.extract_team_count(combined_df.select("ingest_date", *PLAYERS.key))


EXTRACT_TEAM_COUNT_SQL = f"""
    SELECT ingest_date, player_id, season, team, team[1]::INTEGER AS team_count
    FROM player_totals WHERE {IS_COMBINED}
"""


def default_team_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add Gold's default team count to each stint across all snapshots."""
    stints_df = stint_rows(spark, data_dir).select("ingest_date", *PLAYERS.key)
    return trades.default_team_count(stints_df)


DEFAULT_TEAM_COUNT_SQL = f"""
    SELECT ingest_date, player_id, season, team, 1 AS team_count {STINT_ROWS_SQL}
"""


def flag_changed_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the stints of players traded that season, evaluated within each snapshot."""
    keys_df = _read_all_players(spark, data_dir).select("ingest_date", *PLAYERS.key)
    stints_df = trades.filter_stint_rows(keys_df)
    combined_df = trades.filter_combined_rows(keys_df)
    hot_players = joins.estimate_hot_keys(keys_df, "player_id", keys_df.count())
    return trades.flag_changed_team(
        stints_df, combined_df, hot_players, within=["ingest_date"]
    )


FLAG_CHANGED_TEAM_SQL = f"""
    SELECT ingest_date, player_id, season, team,
        (player_id IS NOT NULL AND season IS NOT NULL
            AND bool_or({IS_COMBINED}) OVER (PARTITION BY ingest_date, player_id, season)
        )::INTEGER AS changed_team
    FROM player_totals QUALIFY NOT {IS_COMBINED}
"""


def cast_player_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all player snapshots to the Gold column types."""
    return cleansing.cast_player_columns(inputs.table(spark, data_dir, "player_totals"))


CAST_PLAYER_COLUMNS_SQL = f"WITH {PLAYER_CTES} FROM typed_players"


def cast_team_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all team snapshots to the Gold column types."""
    return cleansing.cast_team_columns(inputs.table(spark, data_dir, "team_seasons"))


CAST_TEAM_COLUMNS_SQL = f"WITH {TEAM_CTES} FROM typed_teams"

_RECORD = TEAMS.subset("playoffs", "w", "l", "n_rtg")


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the season record columns of all team snapshots, leaving other columns unchanged."""
    return cleansing.enforce_schema(
        inputs.table(spark, data_dir, "team_seasons"), _RECORD
    )


ENFORCE_SCHEMA_SQL = (
    f"SELECT * REPLACE ({', '.join(map(sql_column, _RECORD))}) FROM team_seasons"
)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop team rows with a null in any key column."""
    return cleansing.drop_missing(
        inputs.table(spark, data_dir, "team_seasons"), TEAMS.key
    )


DROP_MISSING_SQL = (
    "FROM team_seasons WHERE COLUMNS(['lg', 'season', 'team']) IS NOT NULL"
)


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing pace values in Gold teams with the mean for the league and season."""
    pace_df = inputs.load_teams(spark, data_dir).select(*TEAMS.key, "pace")
    return cleansing.impute_missing(pace_df, means=["pace"], by=["lg", "season"])


IMPUTE_MISSING_SQL = f"""
    WITH {TEAM_CTES}
    SELECT lg, season, team, coalesce(t.pace, avg(t.pace) OVER league) AS pace,
        t.pace IS NULL AND count(t.pace) OVER league > 0 AS pace_imputed
    FROM teams t WINDOW league AS (PARTITION BY lg, season)
"""


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate game reports, keeping the latest revision for each game."""
    return cleansing.deduplicate(
        inputs.load_game_reports(spark, data_dir), ["game_id"], ["revision"]
    )


DEDUPLICATE_SQL = (
    "SELECT DISTINCT ON (game_id) * FROM game_reports ORDER BY game_id, revision DESC"
)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count player rows by snapshot and season."""
    snapshots_df = inputs.table(spark, data_dir, "player_totals")
    return quality.row_counts(snapshots_df, by=["ingest_date", "season"])


ROW_COUNTS_SQL = (
    "SELECT ingest_date, season, count(*) AS row_count FROM player_totals GROUP BY ALL"
)


def require_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per Gold player partition, raising an error if any season is empty."""
    stints_df = inputs.load_stints(spark, data_dir)
    quality.require_rows(stints_df, SEASONS, "Gold playerdata")
    return quality.row_counts(stints_df, PLAYERS.partition_by)


REQUIRE_ROWS_SQL = f"""
    WITH {PLAYER_CTES} SELECT season, team, count(*) AS row_count FROM stints GROUP BY ALL
"""


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report player values that casting would lose, by league, to identify the source feed."""
    snapshots_df = inputs.table(spark, data_dir, "player_totals")
    return quality.check_schema(snapshots_df, PLAYERS.stat_schema, by=["lg"])


CHECK_SCHEMA_SQL = sql_schema_check("player_totals", PLAYERS, by="lg")


def player_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the Gold player job and return the rows it would write."""
    snapshot_df = _read_latest_players(spark, data_dir)
    hot_players = joins.estimate_hot_keys(snapshot_df, "player_id", snapshot_df.count())
    return gold.build_player_gold(snapshot_df, SEASONS, hot_players=hot_players)


PLAYER_GOLD_SQL = f"WITH {PLAYER_CTES} FROM stints"


def team_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the Gold team job and return the rows it would write."""
    return gold.build_team_gold(_read_latest_teams(spark, data_dir), SEASONS)


TEAM_GOLD_SQL = f"WITH {TEAM_CTES} FROM teams"


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all monthly Silver team snapshots from Bronze and read them back."""
    lake = Lake.temporary(spark)
    files_df = inputs.table(spark, data_dir, "bronze_files")
    for month in filters.partition_values(files_df, "ingest_date"):
        silver.bronze_to_silver(files_df, lake, month, TEAMS)
    return readers.scan_all_snapshots(spark, lake, TEAMS)


BRONZE_TO_SILVER_SQL = f"""
    WITH {CLEANED_TABLES}
    SELECT {", ".join(TEAMS.schema.names)}, ingest_date
    FROM cleaned_ratings FULL JOIN cleaned_per_game USING (ingest_date, lg, season, team)
"""
