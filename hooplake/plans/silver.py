"""Clean raw Bronze files into typed, deduplicated Silver tables.

Every input line is accounted for: it becomes a row, is superseded by a later row with the same key,
or is quarantined with its ``problem``. Files are parsed once into a staging table, which feeds the
quarantine, the row count and the Silver write.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, max_by, struct, when, xxhash64

from hooplake.functions.measures import all_present
from hooplake.operators.cleansing import deduplicate, drop_missing, enforce_schema
from hooplake.operators.filters import filter_month, lookup_rows, partition_values
from hooplake.operators.joins import MOST_HOT_IN_FOLDERS, estimate_hot_keys
from hooplake.operators.quality import QualityError, require_schema, row_counts
from hooplake.schemas import (
    CSV_FILE_SPECS,
    GAME_LOG_FILE,
    GAMES,
    PLAYERS,
    TEAMS,
    Dataset,
)
from hooplake.session import run_concurrently
from hooplake.sources.lake import Lake
from hooplake.sources.raw_files import parse_csv_files, parse_game_logs
from hooplake.sources.storage import StagedDataFrame
from hooplake.sources.writers import replace_table, write_silver

# Target number of input lines per task for deduplicating and writing.
TASK_LINES = 100_000
# Hash partitioning balances the tasks only if at least this many output partitions fit in each.
_TASK_FOLDERS = 8


class EmptyDatasetError(QualityError):
    """Raised when a dataset has no rows left after cleaning."""


def bronze_to_silver(
    files: DataFrame,
    lake: Lake,
    month: str,
    dataset: Dataset,
    precedence: str = "file_id",
    impute: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Replace one month of Silver players or teams with that month's cleaned CSV files.

    Duplicate keys are resolved by the highest ``precedence`` column value, then the highest line
    number. A dataset with several file specs gets one row for each key found in any of them.
    Missing values are filled only if ``impute`` is given. If no rows remain, or the write fails,
    Silver is left unchanged.
    """
    latest_by_spec = {
        f"kind{index}": max_by(
            struct(*[name for name in spec.schema.names if name not in dataset.key]),
            when(col("file_name") == spec.file_name, struct(precedence, "line_no")),
        )
        for index, spec in enumerate(CSV_FILE_SPECS[dataset.name])
    }
    with stage_lines(csv_lines(filter_month(files, month), dataset)) as lines:
        counts = row_counts(filter_valid_lines(lines), dataset.partition_by)
        row_count, max_partition_rows = (
            counts.agg(F.sum("row_count"), F.max("row_count")).fillna(0).first()
        )
        table = (
            _repartition_for_write(
                filter_valid_lines(lines),
                dataset,
                precedence,
                row_count,
                max_partition_rows,
            )
            .groupBy(*_partition_and_key_columns(dataset))
            .agg(*[agg_expr.alias(alias) for alias, agg_expr in latest_by_spec.items()])
            .select(*dataset.key, *[f"{alias}.*" for alias in latest_by_spec])
            .select(*dataset.schema.names)
        )
        table = impute(table) if impute else table
        target = (lake, month, dataset.name, dataset.partition_by)
        write_fn = partial(write_silver, table, *target, clustered=impute is None)
        quarantine_path = lake.quarantine(dataset.name, month)
        _write_with_quarantine(
            lines.drop("ingest_date"),
            quarantine_path,
            table,
            dataset,
            write_fn,
            row_count,
        )


def games_to_silver(files: DataFrame, lake: Lake, precedence: str = "file_id") -> None:
    """Rebuild the Silver games table, one row per game, from the JSON logs of all months.

    Duplicates are resolved by highest revision, then latest month, highest ``precedence`` and
    highest line number. The whole table is replaced, since a correction can move a game to another
    season.
    """
    tiebreakers = ["ingest_date", precedence, "line_no"]
    with stage_lines(_parse_game_lines(files)) as lines:
        game_reports = filter_valid_lines(lines).select(
            *GAMES.schema.names, *tiebreakers
        )
        games = deduplicate(game_reports, GAMES.key, ["revision", *tiebreakers]).drop(
            *tiebreakers
        )
        write_fn = partial(
            replace_table, games, lake.silver_table(GAMES.name), GAMES.partition_by
        )
        _write_with_quarantine(
            lines,
            lake.quarantine(GAMES.name),
            games,
            GAMES,
            write_fn,
            filter_valid_lines(lines).count(),
        )


def build_silver_tables(
    files: DataFrame,
    lake: Lake,
    months: Collection[str] | None = None,
    precedence: str = "feed",
) -> None:
    """Build Silver players and teams for ``months`` (all by default), and games for all months.

    A dataset with no valid rows for a month is skipped. ``EmptyDatasetError`` is raised only if all
    of them are empty.
    """

    def try_build(build_fn: Callable[[], None]) -> bool:
        try:
            build_fn()
        except EmptyDatasetError:
            return False
        return True

    jobs = [partial(games_to_silver, files, lake, precedence)] + [
        partial(bronze_to_silver, files, lake, month, dataset, precedence)
        for month in set(months or partition_values(files, "ingest_date"))
        for dataset in (PLAYERS, TEAMS)
    ]
    if not any(
        run_concurrently(files.sparkSession, *[partial(try_build, job) for job in jobs])
    ):
        raise EmptyDatasetError("no usable row is left after cleaning")


def import_snapshots(snapshots: DataFrame, lake: Lake, dataset: Dataset) -> None:
    """Write externally cleaned snapshots to Silver unchanged, one directory per month."""
    for month, row_count in row_counts(snapshots, ["ingest_date"]).collect():
        snapshot = filter_month(snapshots, month).drop("ingest_date")
        write_silver(
            snapshot, lake, month, dataset.name, dataset.partition_by, row_count
        )


def csv_lines(files: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse a dataset's CSV files into typed lines, with any rejection reason in ``problem``."""
    typed_dfs = []
    for spec in CSV_FILE_SPECS[dataset.name]:
        raw_df = parse_csv_files(
            _filter_by_file_name(files, spec.file_name), spec.schema.names
        )
        typed_dfs.append(enforce_schema(raw_df, spec.schema))
    lines = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), typed_dfs)
    return _flag_missing_keys(lines, dataset.key)


def stage_lines(lines: DataFrame) -> StagedDataFrame:
    """Stage parsed lines, keeping the raw text only for rejected ones."""
    return StagedDataFrame(
        lines.withColumn("line", expr("if(problem IS NULL, NULL, line)")), "lines"
    )


def build_rejection_report(files: DataFrame) -> DataFrame:
    """Count the lines that cleaning would reject, by feed, month, file name and ``problem``."""
    group_by = ["feed", "ingest_date", "file_name", "problem"]
    parsed = (
        _parse_game_lines(files),
        csv_lines(files, PLAYERS),
        csv_lines(files, TEAMS),
    )
    return row_counts(
        rejected(reduce(DataFrame.union, [df.select(*group_by) for df in parsed])),
        group_by,
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("problem").isNull())


def rejected(lines: DataFrame) -> DataFrame:
    return drop_missing(lines, ["problem"])


def quarantine(lines: DataFrame, dataset: Dataset, path: str) -> None:
    """Overwrite the quarantine table at ``path`` with the rejected lines."""
    replace_table(rejected(lines).drop(*dataset.schema.names).hint("rebalance"), path)


def _parse_game_lines(files: DataFrame) -> DataFrame:
    return _flag_missing_keys(
        parse_game_logs(_filter_by_file_name(files, GAME_LOG_FILE)), GAMES.key
    )


def _filter_by_file_name(files: DataFrame, file_name: str) -> DataFrame:
    return lookup_rows(files, file_name=file_name).drop("content")


def _flag_missing_keys(lines: DataFrame, key: Sequence[str]) -> DataFrame:
    missing_key_reason = when(~all_present(*key), "missing_key")
    return lines.withColumn("problem", coalesce("problem", missing_key_reason))


def _partition_and_key_columns(dataset: Dataset) -> list[str]:
    return list(dict.fromkeys([*dataset.partition_by, *dataset.key]))


def _repartition_for_write(
    lines: DataFrame,
    dataset: Dataset,
    precedence: str,
    rows: int,
    max_partition_rows: int,
) -> DataFrame:
    """Repartition the valid lines (``rows`` in total) so each key is in the task that writes it.

    The partition columns are part of the key, so deduplication reuses this shuffle. If
    ``max_partition_rows`` is small, each task gets whole output partitions. Otherwise the lines are
    range-partitioned by key, and hot keys are first reduced map-side to limit skew.
    """
    # Keys are never null here. Marking them non-nullable lets Spark skip an extra sort on write.
    lines = lines.fillna("", dataset.partition_by)
    num_tasks = max(
        lines.sparkSession.sparkContext.defaultParallelism, rows // TASK_LINES
    )
    if max_partition_rows * _TASK_FOLDERS <= TASK_LINES:
        return lines.repartition(num_tasks, *dataset.partition_by)
    key_hash = xxhash64(*dataset.key)
    if hot_keys := estimate_hot_keys(
        lines.select(key_hash.alias("key")), "key", rows, MOST_HOT_IN_FOLDERS
    ):
        hot_lines = lines.filter(key_hash.isin(hot_keys))
        latest = deduplicate(
            hot_lines, [*dataset.key, "file_name"], [precedence, "line_no"]
        )
        lines = lines.filter(~key_hash.isin(hot_keys)).union(latest)
    return lines.repartitionByRange(num_tasks, *_partition_and_key_columns(dataset))


def _write_with_quarantine(
    lines: DataFrame,
    quarantine_path: str,
    table: DataFrame,
    dataset: Dataset,
    write_fn: Callable[[int], None],
    rows: int,
) -> None:
    """Quarantine rejected lines while concurrently validating and writing the cleaned table."""

    def validate_and_write() -> None:
        require_schema(table, dataset.schema)
        if not rows:
            raise EmptyDatasetError(
                f"no usable {dataset.name} row is left after cleaning"
            )
        write_fn(rows)

    run_concurrently(
        lines.sparkSession,
        partial(quarantine, lines, dataset, quarantine_path),
        validate_and_write,
    )
