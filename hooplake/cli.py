"""Command-line interface with one subcommand per job, for a scheduler or ``spark-submit``."""

from __future__ import annotations

import argparse
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hooplake import schemas
from hooplake.functions.dates import month_start
from hooplake.operators.filters import season_range, seasons_until
from hooplake.operators.quality import QualityError
from hooplake.plans import bronze, current_stints, gold, marts, refresh, silver
from hooplake.queries import named_queries
from hooplake.schemas import GAMES, PLAYERS, TEAMS
from hooplake.session import build_session
from hooplake.sources import catalog, listing, readers
from hooplake.sources.archives import latest_download_month
from hooplake.sources.folders import scan_archives, scan_raw_folder
from hooplake.sources.lake import Lake
from hooplake.streaming import ingest, intake, leaderboard, standings, streaks
from hooplake.streaming.runner import BATCH_BYTES, read_feed, await_termination

_DATASETS = {"players": PLAYERS, "teams": TEAMS}
_STREAMS = {
    "landing": (schemas.ARCHIVE_FEED_SCHEMA, ingest.start_landing),
    "cleaning": (schemas.FILE_FEED_SCHEMA, ingest.start_cleaning),
    "leaderboard": (schemas.POINTS_FEED_SCHEMA, leaderboard.start_leaderboard),
    "standings": (schemas.REPORT_FEED_SCHEMA, standings.start_standings),
    "streaks": (schemas.REPORT_FEED_SCHEMA, streaks.start_streaks),
    "intake": (schemas.REPORT_FEED_SCHEMA, intake.start_intake),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job. Return exit code 1 on a failed quality check or an invalid path or query."""
    args = _build_parser().parse_args(argv)
    try:
        args.job(spark or build_session(args.master), args)
    except (QualityError, AnalysisException) as error:
        print(f"stopped: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return 1
    return 0


def _run_monthly(spark: SparkSession, args: Namespace) -> None:
    """Run the Bronze, Silver and Gold pipeline on one month's downloads."""
    month = args.month or latest_download_month(_read_archives(spark, args, None))
    archives = _read_archives(spark, args, month)
    refresh.monthly_refresh(
        archives, args.lake, month, args.first, args.last, args.run_id
    )


def _land(spark: SparkSession, args: Namespace) -> None:
    """Extract downloaded archives into Bronze."""
    bronze.land_archives(_read_archives(spark, args, args.month), args.lake, args.month)


def _list_versions(spark: SparkSession, args: Namespace) -> None:
    """List every version of every file in Bronze."""
    _write_or_show(bronze.list_bronze_versions(spark, args.lake), args)


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Restore Bronze files to an earlier point in time."""
    filters = (args.feed, args.month, args.file_name)
    _write_or_show(
        bronze.restore_bronze(spark, args.lake.bronze, args.time, *filters), args
    )


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean one month of Bronze players or teams into Silver."""
    files, precedence = _read_raw_files(spark, args, args.month)
    silver.bronze_to_silver(
        files, args.lake, args.month, _DATASETS[args.dataset], precedence
    )


def _clean_games(spark: SparkSession, args: Namespace) -> None:
    """Clean the game logs of all months into Silver."""
    files, precedence = _read_raw_files(spark, args, None)
    silver.games_to_silver(files, args.lake, precedence)


def _clean_all(spark: SparkSession, args: Namespace) -> None:
    """Build Silver players and teams for all or selected months, plus Silver games."""
    files, precedence = _read_raw_files(spark, args, None)
    silver.build_silver_tables(files, args.lake, args.months, precedence)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish one season of players or teams to Gold."""
    dataset = _DATASETS[args.dataset]
    gold.publish_season(
        spark, dataset, args.season, args.silver_path, args.gold_path, args.month
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill Gold players or teams for a range of seasons."""
    dataset = _DATASETS[args.dataset]
    paths = (args.silver_path, args.gold_path)
    gold.backfill_gold(spark, dataset, *paths, args.month, args.first, args.last)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild both Gold tables from one monthly Silver snapshot."""
    month, players = readers.scan_snapshot_with_month(
        spark, args.lake.silver, args.month, PLAYERS
    )
    teams = readers.scan_dataset(spark, args.lake.snapshot(month, TEAMS.name), TEAMS)
    seasons = seasons_until(month, args.first, args.last)
    run_id = args.run_id and f"{args.run_id}/{month}"
    refresh.refresh_gold(
        players, teams, args.lake, seasons, run_id, args.seasons_per_step
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge new Silver snapshots into the current stints table, or re-merge a given month."""
    snapshots = readers.scan_all_snapshots(spark, args.lake, PLAYERS)
    if args.month:
        current_stints.merge_month(snapshots, args.lake, args.month)
    else:
        current_stints.merge_new_months(snapshots, args.lake)


def _build_marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the dashboard tables from Gold players and teams and the Silver games."""
    games = readers.scan_dataset(
        spark, args.games or args.lake.silver_table(GAMES.name), GAMES
    )
    marts.refresh_reports(args.lake, games, season_range(args.first, args.last))


def _print_latest_file(spark: SparkSession, args: Namespace) -> None:
    """Print the path of the latest Parquet file in a folder, or fail if there is none."""
    if args.listing:
        print(
            listing.latest_file_in(
                readers.scan_parquet(spark, args.listing), args.folder
            )
        )
    else:
        print(
            listing.latest_file(listing.list_files(spark, args.folder))
            .first()
            .object_key
        )


def _register(spark: SparkSession, args: Namespace) -> None:
    """Register the Gold tables, or their new partitions, in the catalog."""
    catalog.register_tables(spark, args.lake, args.database)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over gold_players, gold_teams and the reporting tables."""
    _write_or_show(catalog.query_gold(spark, args.lake, args.statement), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of source tables."""
    _write_or_show(named_queries()[args.name](spark, args.data_dir), args)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a folder of incoming Parquet files."""
    schema, start_stream = _STREAMS[args.name]
    feed = read_feed(spark, args.feed, schema, args.batch_bytes)
    queries = start_stream(feed, args.lake, every=args.every)
    await_termination(*queries if isinstance(queries, tuple) else [queries])


def _read_archives(
    spark: SparkSession, args: Namespace, month: str | None
) -> DataFrame:
    if args.downloads:
        return scan_archives(spark, args.downloads, month)
    return readers.scan_parquet(spark, args.archive_table)


def _read_raw_files(
    spark: SparkSession, args: Namespace, month: str | None
) -> tuple[DataFrame, str]:
    """Return the raw files and the precedence column that resolves duplicate keys across files."""
    if args.file_table:
        return readers.scan_parquet(spark, args.file_table), "file_id"
    if args.raw_folder:
        return scan_raw_folder(spark, args.raw_folder), "feed"
    return bronze.read_bronze(spark, args.lake, month), "feed"


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=40)


def _parse_month(text: str) -> str:
    try:
        month_start(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return text


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


_OPTIONS = {
    "dataset": {"choices": _DATASETS},
    "--lake": {
        "type": Lake,
        "required": True,
        "help": "root folder or URI of the lake",
    },
    "--silver-path": {
        "required": True,
        "help": "Silver root, table or single snapshot",
    },
    "--gold-path": {"required": True, "help": "folder of the Gold table"},
    "--month": {"type": _parse_month, "help": "ingest month as YYYY-MM"},
    "--months": {
        "type": _parse_month,
        "nargs": "+",
        "help": "ingest months (default: all)",
    },
    "time": {
        "type": _parse_timestamp,
        "help": "ISO date or time, in UTC unless it says otherwise",
    },
    "--file-name": {"help": "only the files of this name"},
    "--raw-folder": {
        "help": "folder of [<feed>/]ingest_date=YYYY-MM/<file> to read instead"
    },
    "--season": {"type": int, "required": True},
    "--first": {"type": int, "default": schemas.FIRST_SEASON, "help": "first season"},
    "--last": {
        "type": int,
        "help": "last season (default: the month's year, else this year)",
    },
    "--run-id": {"help": "a retry with the same id skips the finished steps"},
    "--seasons-per-step": {
        "type": int,
        "help": "seasons to write between restart points",
    },
    "--file-table": {
        "help": "Parquet table of raw files to read instead of the lake's Bronze"
    },
    "--games": {
        "help": "Parquet table of game reports to read instead of the Silver games"
    },
    "--listing": {
        "help": "Parquet table of objects to search instead of the file system"
    },
    "--database": {"required": True},
    "--data-dir": {"required": True, "help": "folder of the source tables"},
    "--feed": {"required": True, "help": "folder into which Parquet files arrive"},
    "--every": {"help": "interval such as '5 minutes' (default: stop once caught up)"},
    "--batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "most input of one batch",
    },
    "--output": {"help": "new folder for the whole result as Parquet (default: print)"},
    "--rows": {"type": int, "default": 20, "help": "rows to print"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "hooplake", description="Jobs of the basketball lake."
    )
    parser.add_argument(
        "--master", help="Spark master, if not started through spark-submit"
    )
    subparsers = parser.add_subparsers(title="jobs", required=True, metavar="JOB")

    def add_job(name: str, job: Callable, options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    for ingest_parser in (
        add_job("monthly", _run_monthly, "--lake --month --first --last --run-id"),
        add_job("land", _land, "--lake --month"),
    ):
        source_group = ingest_parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--downloads", help="folder of <feed>/<name>.zip files"
        )
        source_group.add_argument(
            "--archive-table", help="Parquet table with a row per download"
        )
    add_job("versions", _list_versions, "--lake --output --rows")
    restore = add_job(
        "restore", _restore, "time --lake --month --file-name --output --rows"
    )
    restore.add_argument("--feed", help="only the files of this feed")
    clean = add_job("clean", _clean, "dataset --lake --file-table --raw-folder")
    clean.add_argument("--month", required=True, **_OPTIONS["--month"])
    add_job("clean-games", _clean_games, "--lake --file-table --raw-folder")
    add_job("clean-all", _clean_all, "--lake --months --file-table --raw-folder")
    add_job("publish", _publish, "dataset --season --silver-path --gold-path --month")
    add_job(
        "backfill",
        _backfill,
        "dataset --silver-path --gold-path --month --first --last",
    )
    add_job(
        "refresh", _refresh, "--lake --month --first --last --run-id --seasons-per-step"
    )
    add_job("merge", _merge, "--lake --month")
    add_job("marts", _build_marts, "--lake --games --first --last")
    add_job("latest-file", _print_latest_file, "--listing").add_argument("folder")
    add_job("register", _register, "--lake --database")
    add_job("sql", _sql, "--lake --output --rows").add_argument("statement")
    query = add_job("query", _query, "--data-dir --output --rows")
    query.add_argument(
        "name", choices=sorted(named_queries()), metavar="NAME", help="%(choices)s"
    )
    stream = add_job("stream", _stream, "--lake --feed --every --batch-bytes")
    stream.add_argument("name", choices=_STREAMS)
    return parser
