"""Ingestion queries: land raw files in Bronze, validate and clean them, and list Silver files."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hooplake.operators.filters import latest_month
from hooplake.operators.quality import QualityError
from hooplake.plans import bronze, silver
from hooplake.queries import inputs
from hooplake.queries.inputs import SEASONS, sql_column, sql_list
from hooplake.schemas import (
    CSV_FILE_SPECS,
    GAME_LOG_FILE,
    GAMES,
    PLAYERS,
    TEAMS,
    CsvFileSpec,
    Dataset,
)
from hooplake.sources import listing
from hooplake.sources.lake import Lake
from hooplake.sources.raw_files import check_csv_files
from hooplake.sources.readers import scan_dataset, scan_parquet

LANDED_FILE = (*bronze.FILE_KEY, "archive_id", "size_bytes", "sha256")
_KINDS = [spec for specs in CSV_FILE_SPECS.values() for spec in specs]

_FIELD = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'
LINE_TABLES = rf"""
    lines AS (
        SELECT file_id, ingest_date, file_name,
            unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (
            SELECT *, regexp_split_to_array(regexp_replace(body, '^\x{{FEFF}}', ''), '\r?\n')
                AS parts
            FROM bronze_files
        )
    ),
    split_lines AS (
        SELECT *, CASE WHEN regexp_full_match(line || ',', '(?:{_FIELD},)*') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '({_FIELD}),', 1)
        ] END AS fields
        FROM lines WHERE file_name LIKE '%.csv'
    ),
    csv_lines AS (
        SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY line_no) AS names
        FROM split_lines
    )
"""


def _sql_cleaned(spec: CsvFileSpec, dataset: Dataset) -> str:
    """Build SQL that casts the rows of files matching ``spec`` and deduplicates them per month."""
    field_template = "nullif(nullif(fields[list_position(names, '{}')], ''), 'NA')"
    select_list = ", ".join(
        sql_column(field, field_template.format(field.name)) for field in spec.schema
    )
    return f"""(
        SELECT * EXCLUDE (file_id, line_no) FROM (
            SELECT ingest_date, file_id, line_no, {select_list} FROM csv_lines
            WHERE file_name = '{spec.file_name}' AND line_no > 1 AND len(fields) = len(names)
                AND list_has_all(names, [{sql_list(spec.schema.names)}])
        )
        WHERE {" AND ".join(f"{name} IS NOT NULL" for name in dataset.key)}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY ingest_date, {", ".join(dataset.key)} ORDER BY file_id DESC, line_no DESC
        )
    )"""


CLEANED_TABLES = f"""
    {LINE_TABLES},
    cleaned_players AS {_sql_cleaned(CSV_FILE_SPECS[PLAYERS.name][0], PLAYERS)},
    cleaned_ratings AS {_sql_cleaned(CSV_FILE_SPECS[TEAMS.name][0], TEAMS)},
    cleaned_per_game AS {_sql_cleaned(CSV_FILE_SPECS[TEAMS.name][1], TEAMS)}
"""
_NEWEST_FILES = "ingest_date = (SELECT max(ingest_date) FROM bronze_files)"


def _ingest_to_temp_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.temporary(spark)
    bronze.land_archives(inputs.table(spark, data_dir, "source_archives"), lake)
    return lake


def land_monthly_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all archives into Bronze and list the current version of each file."""
    return bronze.read_bronze(spark, _ingest_to_temp_lake(spark, data_dir)).select(
        *LANDED_FILE
    )


def bronze_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all archives into Bronze and list every stored version of each file."""
    return bronze.list_bronze_versions(spark, _ingest_to_temp_lake(spark, data_dir))


def bronze_restore(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2026, 2, 12, tzinfo=timezone.utc),
) -> DataFrame:
    """Ingest all archives, restore Bronze to its state at ``as_of``, and report on each file."""
    return bronze.restore_bronze(
        spark, _ingest_to_temp_lake(spark, data_dir).bronze, as_of
    )


def archive_member_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all archive members, flagging failed downloads, unwanted files and name collisions."""
    return bronze.build_member_inventory(
        inputs.table(spark, data_dir, "source_archives")
    )


def bronze_csv_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each Bronze CSV file for header drift and malformed lines."""
    return check_csv_files(
        inputs.table(spark, data_dir, "bronze_files").drop("feed"), _KINDS
    )


BRONZE_CSV_CHECK_SQL = f"""
    WITH {LINE_TABLES},
    kinds (file_name, expected) AS (
        VALUES {", ".join(f"('{spec.file_name}', [{sql_list(spec.schema.names)}])" for spec in _KINDS)}
    ),
    files AS (
        SELECT file_id, ingest_date, file_name, coalesce(names, []) AS names, expected,
            count(*) FILTER (line_no > 1 AND line <> '') AS data_lines,
            count(*) FILTER (line_no > 1 AND line <> '' AND len(fields) = len(names)) AS good_lines
        FROM csv_lines JOIN kinds USING (file_name) GROUP BY ALL
    )
    SELECT file_id, ingest_date, file_name,
        concat_ws(',', list_sort([n FOR n IN expected IF n NOT IN names])) AS missing_columns,
        concat_ws(',', list_sort(list_distinct([n FOR n IN names IF n NOT IN expected])))
            AS extra_columns,
        good_lines, data_lines - good_lines AS malformed_lines,
        list_has_all(names, expected) AS accepted
    FROM files
"""


def silver_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected records by feed, month, file and reason to identify feeds that need fixing."""
    return silver.build_rejection_report(inputs.table(spark, data_dir, "bronze_files"))


def _build_latest_silver(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    files_df = inputs.table(spark, data_dir, "bronze_files")
    lake = Lake.temporary(spark)
    month = latest_month(files_df)
    if month is None:
        raise QualityError("Bronze holds no files")
    silver.bronze_to_silver(files_df, lake, month, dataset)
    return scan_dataset(spark, lake.snapshot(month, dataset.name), dataset)


def player_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the latest month's player files, write them to Silver, and return the snapshot."""
    return _build_latest_silver(spark, data_dir, PLAYERS)


PLAYER_BRONZE_TO_SILVER_SQL = f"""
    WITH {CLEANED_TABLES}
    SELECT * EXCLUDE (ingest_date) FROM cleaned_players WHERE {_NEWEST_FILES}
"""


def team_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and join the latest month's two team file types into Silver and return the snapshot."""
    return _build_latest_silver(spark, data_dir, TEAMS)


TEAM_BRONZE_TO_SILVER_SQL = f"""
    WITH {CLEANED_TABLES}
    SELECT {", ".join(TEAMS.schema.names)}
    FROM cleaned_ratings FULL JOIN cleaned_per_game USING (ingest_date, lg, season, team)
    WHERE {_NEWEST_FILES}
"""


def game_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all JSON game logs, write one row per game to Silver, and return the table."""
    lake = Lake.temporary(spark)
    silver.games_to_silver(inputs.table(spark, data_dir, "bronze_files"), lake)
    return scan_parquet(spark, lake.silver_table(GAMES.name), GAMES.schema)


def _sql_json_integer(field_path: str, sql_type: str = "INTEGER") -> str:
    return f"""CASE WHEN json_type(line, '$.{field_path}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(line ->> '$.{field_path}' AS {sql_type}) END"""


GAME_BRONZE_TO_SILVER_SQL = rf"""
    WITH {LINE_TABLES},
    objects AS MATERIALIZED (FROM lines WHERE file_name = '{GAME_LOG_FILE}' AND json_valid(line)),
    parsed AS (
        SELECT ingest_date, file_id, line_no,
            {_sql_json_integer("game_id", "BIGINT")} AS game_id,
            {_sql_json_integer("revision")} AS revision,
            line ->> '$.lg' AS lg,
            {_sql_json_integer("season")} AS season,
            TRY_CAST(regexp_extract(line ->> '$.game_date', '^\d{{4}}-\d\d-\d\d$') AS DATE)
                AS game_date,
            line ->> '$.home.team' AS home_team,
            line ->> '$.away.team' AS away_team,
            {_sql_json_integer("home.pts")} AS home_pts,
            {_sql_json_integer("away.pts")} AS away_pts,
            {_sql_json_integer("possessions")} AS possessions
        FROM objects
    )
    SELECT * EXCLUDE (ingest_date, file_id, line_no) FROM parsed WHERE game_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY game_id
        ORDER BY revision DESC NULLS LAST, ingest_date DESC, file_id DESC, line_no DESC
    )
"""

_SILVER_OBJECTS = r"""
    silver_objects AS (
        SELECT *, part[1] AS feed, part[3][13:] AS ingest_date, part[4] AS dataset,
            suffix(object_key, '.parquet') AS is_parquet
        FROM (SELECT *, string_split(object_key, '/') AS part FROM lake_objects)
        WHERE len(part) > 4 AND part[1] <> '' AND part[2] = 'silver'
            AND regexp_full_match(part[3], 'ingest_date=\d{4}-\d\d')
            AND part[4] IN ('playerdata', 'teamdata')
    )
"""


def latest_silver_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest Parquet file in each monthly Silver folder."""
    objects_df = listing.filter_silver_objects(
        inputs.table(spark, data_dir, "lake_objects")
    )
    return listing.latest_file(objects_df, by=listing.SILVER_FOLDER_COLUMNS)


LATEST_SILVER_FILE_SQL = f"""
    WITH {_SILVER_OBJECTS}
    SELECT feed, ingest_date, dataset, object_key, last_modified, size_bytes
    FROM silver_objects WHERE is_parquet
    QUALIFY 1 = row_number() OVER (
        PARTITION BY feed, ingest_date, dataset ORDER BY last_modified DESC, object_key
    )
"""


def silver_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each monthly Silver folder's files and whether it is ready for a Gold refresh."""
    return listing.build_silver_inventory(inputs.table(spark, data_dir, "lake_objects"))


SILVER_FILE_INVENTORY_SQL = f"""
    WITH {_SILVER_OBJECTS}
    SELECT feed, ingest_date, dataset,
        count(*) FILTER (is_parquet) AS parquet_files,
        count(*) FILTER (NOT is_parquet) AS other_files,
        coalesce(sum(size_bytes) FILTER (is_parquet), 0)::BIGINT AS parquet_bytes,
        count(*) FILTER (is_parquet AND size_bytes = 0) AS empty_files,
        parquet_files > 0 AS ready
    FROM silver_objects GROUP BY feed, ingest_date, dataset
"""


def lake_refresh_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether cleaning or publishing is pending for each feed, ingest month and dataset."""
    return listing.get_refresh_backlog(
        inputs.table(spark, data_dir, "lake_objects"), SEASONS
    )


LAKE_REFRESH_BACKLOG_SQL = rf"""
    WITH {_SILVER_OBJECTS},
    objects AS (SELECT *, string_split(object_key, '/') AS part FROM lake_objects),
    landed AS (
        SELECT part[1] AS feed, part[4][13:] AS ingest_date, max(last_modified) AS landed_at
        FROM objects
        WHERE regexp_matches(object_key, '(?s)^[^/]+/bronze/stats/ingest_date=\d{{4}}-\d\d/.')
        GROUP BY ALL
    ),
    cleaned AS (
        SELECT feed, ingest_date, dataset, max(last_modified) AS cleaned_at
        FROM silver_objects WHERE is_parquet GROUP BY ALL
    ),
    months AS (
        SELECT *, {len(SEASONS)} - (
            SELECT count(DISTINCT part[4]) FROM objects
            WHERE part[1:3] = [feed, 'gold', dataset] AND suffix(object_key, '.parquet')
                AND part[4] IN ({sql_list(f"season={season}" for season in SEASONS)})
                AND last_modified >= cleaned_at
        ) AS stale
        FROM (SELECT *, unnest(['playerdata', 'teamdata']) AS dataset FROM landed)
        LEFT JOIN cleaned USING (feed, ingest_date, dataset)
    )
    SELECT feed, ingest_date, dataset, landed_at, cleaned_at,
        CASE WHEN cleaned_at IS NULL OR cleaned_at < landed_at THEN 'clean'
            WHEN stale > 0 AND ingest_date = max(ingest_date) OVER (PARTITION BY feed)
            THEN 'publish' ELSE 'none' END AS next_step,
        if(next_step = 'publish', stale, 0) AS stale_seasons
    FROM months
"""
