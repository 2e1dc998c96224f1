"""Streaming results must not depend on arrival order, batch boundaries, restarts or batch replays.

Tests using `deliver` feed a randomly ordered table in parts and restart the job for each part. The
second part's micro-batch also fails after its writes, forcing the restarted job to replay it.
"""

import hashlib
import os
import random
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sha2
from pyspark.sql.streaming import DataStreamWriter

from hooplake import schemas
from hooplake.operators import filters
from hooplake.plans.bronze import read_bronze
from hooplake.queries import streams
from hooplake.queries.inputs import SEASONS
from hooplake.sources.changelog import ChangeLog
from hooplake.sources.readers import scan_all_snapshots, scan_parquet
from hooplake.streaming import ingest, intake, leaderboard, runner, standings, streaks
from tests import brute_force
from tests.samples import (
    BRONZE_FILES_SCHEMA,
    GAME_REPORTS_SCHEMA,
    PLAYER_CSV,
    make_csv,
    frame,
    make_raw_file,
    make_game_report,
    make_stint,
)
from tests.support import assert_matches_sql, assert_rows, list_data_files

NUM_PARTS = 3


@pytest.fixture
def deliver(spark, hostile_dir, tmp_path, monkeypatch):
    """Stream a table to a job in parts, yielding the cumulative input directory after each part."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def fail_after_each_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise ConnectionError("made-up outage")

        return original_foreach_batch(writer, process_then_fail)

    def stream_in_parts(table_name, schema, start_queries):
        table = pq.read_table(f"{hostile_dir}/{table_name}.parquet")
        row_order = random.Random(9).sample(range(len(table)), len(table))
        folder = tmp_path / f"{table_name}.parquet"
        folder.mkdir()
        feed = runner.read_feed(spark, str(folder), schema)
        for part in range(NUM_PARTS):
            pq.write_table(
                table.take(row_order[part::NUM_PARTS]), folder / f"{part}.parquet"
            )
            if part == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="outage"
                ):
                    patch.setattr(
                        DataStreamWriter, "foreachBatch", fail_after_each_batch
                    )
                    runner.await_termination(*start_queries(feed))
            runner.await_termination(*start_queries(feed))
            yield str(tmp_path)

    return stream_in_parts


@pytest.mark.parametrize("most_listed", [filters.MOST_LISTED, 1])
def test_standings_and_streaks_match_reference_after_each_batch(
    spark, lake, deliver, monkeypatch, most_listed
):
    monkeypatch.setattr(filters, "MOST_LISTED", most_listed)

    def start_queries(feed):
        return standings.start_standings(feed, lake), streaks.start_streaks(feed, lake)

    for input_dir in deliver("game_reports", schemas.REPORT_FEED_SCHEMA, start_queries):
        assert_matches_sql(
            standings.read_standings(spark, lake),
            input_dir,
            streams.STREAM_STANDINGS_SQL,
        )
        assert_matches_sql(
            streaks.read_streaks(spark, lake),
            input_dir,
            streams.STREAM_CURRENT_STREAKS_SQL,
        )


def test_each_report_is_stored_once(spark, lake, deliver):
    for input_dir in deliver(
        "game_reports",
        schemas.REPORT_FEED_SCHEMA,
        lambda feed: intake.start_intake(feed, lake),
    ):
        assert_matches_sql(
            intake.summarize_feed_health(spark, lake),
            input_dir,
            streams.STREAM_GAME_FEED_INTAKE_SQL,
        )
        reports_df = intake.read_reports(spark, lake).drop("reported_at")
        assert_matches_sql(
            reports_df,
            input_dir,
            "SELECT DISTINCT * EXCLUDE (reported_at) FROM game_reports",
        )


def test_leaderboard_matches_reference_after_each_batch(spark, lake, deliver):
    def start_queries(feed):
        return [leaderboard.start_leaderboard(feed, lake, SEASONS)]

    for input_dir in deliver(
        "player_totals", schemas.POINTS_FEED_SCHEMA, start_queries
    ):
        leaderboard_df = leaderboard.read_leaderboard(spark, lake)
        assert_matches_sql(
            leaderboard_df, input_dir, streams.STREAM_SEASON_LEADERBOARD_SQL
        )


def test_silver_matches_reference_after_each_batch_without_duplicate_rejects(
    spark, lake, deliver
):
    for input_dir in deliver(
        "bronze_files",
        schemas.FILE_FEED_SCHEMA,
        lambda feed: [ingest.start_cleaning(feed, lake)],
    ):
        totals_df = (
            scan_all_snapshots(spark, lake, schemas.PLAYERS)
            .groupBy("ingest_date", "season", "team")
            .agg(count("*").alias("row_count"), F.sum("pts").alias("pts"))
        )
        assert_matches_sql(totals_df, input_dir, streams.STREAM_BRONZE_TO_SILVER_SQL)
    rejected_df = scan_parquet(
        spark, lake.quarantine(ingest.REJECTED_LINES_TABLE)
    ).select("file_id", "line_no")
    assert rejected_df.count() == rejected_df.distinct().count() > 0


def test_late_arriving_download_does_not_overwrite_newer_version(spark, lake, deliver):
    def start_queries(feed):
        return [ingest.start_landing(feed, lake)]

    for input_dir in deliver(
        "source_archives", schemas.ARCHIVE_FEED_SCHEMA, start_queries
    ):
        expected = brute_force.land(brute_force.table(input_dir, "source_archives"))
        bronze_df = read_bronze(spark, lake).select(
            "feed", "ingest_date", "file_name", sha2("content", 256)
        )
        assert_rows(
            bronze_df,
            [
                (*key, hashlib.sha256(file[1]).hexdigest())
                for key, file in expected.items()
            ],
        )


@pytest.fixture
def arrive(spark, lake, tmp_path):
    """Append reports to the feed and run the standings and streaks queries to completion."""

    def process_reports(*reports):
        frame(spark, GAME_REPORTS_SCHEMA, reports).write.parquet(
            f"{tmp_path}/feed", mode="append"
        )
        feed = runner.read_feed(spark, f"{tmp_path}/feed", schemas.REPORT_FEED_SCHEMA)
        runner.await_termination(
            standings.start_standings(feed, lake), streaks.start_streaks(feed, lake)
        )

    return process_reports


def test_correcting_old_game_merges_streaks_across_years(spark, lake, arrive):
    outcomes = {-800: "L", -790: "W", -400: "L", -10: "W", 5: "W"}
    arrive(
        *[
            make_game_report(day, "A", "B", 2 * (result == "W"), 1)
            for day, result in outcomes.items()
        ]
    )

    def read_streak():
        return (
            streaks.read_streaks(spark, lake)
            .filter("team = 'A'")
            .select("won", "games")
        )

    assert_rows(read_streak(), [(True, 2)])
    arrive(make_game_report(-400, "A", "B", 2, 1, revision=2))
    assert_rows(read_streak(), [(True, 4)])
    arrive(make_game_report(5, "A", "B", 0, 1, day=-2_000, revision=2))
    assert_rows(read_streak(), [(True, 3)])


def test_streaks_are_computed_once_from_cached_relevant_games(arrive, monkeypatch):
    arrive(*[make_game_report(day, "A", "B", 2, 1) for day in range(10, 40)])
    calls = []
    original_closing_runs = streaks.closing_runs

    def closing_runs_spy(team_games_df, by):
        calls.append(
            (team_games_df.is_cached, {row.game_id for row in team_games_df.collect()})
        )
        return original_closing_runs(team_games_df, by)

    monkeypatch.setattr(streaks, "closing_runs", closing_runs_spy)
    arrive(
        make_game_report(37, "A", "B", 0, 1, revision=2),
        make_game_report(40, "A", "B", 2, 1),
    )
    assert calls == [(True, {37, 38, 39, 40})]


def test_only_valid_games_end_a_streak(spark, lake, arrive):
    def read_streak():
        return (
            streaks.read_streaks(spark, lake)
            .filter("team = 'A'")
            .select("won", "games")
        )

    arrive(
        *[make_game_report(day, "A", "B", 2 * (day != 14), 1) for day in range(10, 17)]
    )
    assert_rows(read_streak(), [(True, 2)])
    voided_report = make_game_report(14, "A", "B", None, None, revision=2)
    incomplete_reports = [
        make_game_report(20, "A", None, 0, 1),
        make_game_report(21, "A", "B", 0, 1, season=None),
    ]
    arrive(
        voided_report, *incomplete_reports, *[make_game_report(22, "A", "B", 2, 1)] * 2
    )
    assert_rows(read_streak(), [(True, 7)])
    # game_id breaks same-day ties, so this loss sorts just before the stored win in game 12.
    arrive(
        make_game_report(1, "A", "B", 0, 1, day=12),
        make_game_report(23, "A", "B", 2, 1),
    )
    assert_rows(read_streak(), [(True, 6)])


def test_standings_and_streaks_recover_from_failure_between_table_and_ledger_writes(
    spark, lake, arrive, monkeypatch
):
    original_append = ChangeLog.append

    def fail_on_ledger_append(log, changes_df, batch_id):
        if log.path.endswith("ledger"):
            raise ConnectionError("made-up outage")
        original_append(log, changes_df, batch_id)

    arrive(make_game_report(1, "A", "B", 2, 1))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(ChangeLog, "append", fail_on_ledger_append)
        arrive(make_game_report(2, "A", "B", 2, 1))
    arrive()
    assert_rows(
        streaks.read_streaks(spark, lake).select("team", "games"), [("A", 2), ("B", 2)]
    )
    arrive(make_game_report(3, "B", "A", 2, 1))
    standings_df = standings.read_standings(spark, lake).select(
        "team", "wins", "losses"
    )
    assert_rows(standings_df, [("A", 2, 1), ("B", 1, 2)])


def test_voiding_only_game_removes_teams_and_preserves_other_seasons(
    spark, lake, arrive
):
    arrive(
        make_game_report(1, "A", "B", 2, 1, season=2024),
        make_game_report(2, "C", "D", 2, 1, lg="M"),
    )
    first_batch_files = set(list_data_files(lake.gold(standings.TABLE)))
    arrive(
        make_game_report(2, None, None, None, None, revision=2, lg=None, season=None)
    )
    arrive(make_game_report(2, "C", "D", 2, 1, lg="M"))
    for read_table in (standings.read_standings, streaks.read_streaks):
        assert_rows(read_table(spark, lake).select("team"), [("A",), ("B",)])
    assert first_batch_files and first_batch_files <= set(
        list_data_files(lake.gold(standings.TABLE))
    )


def count_rows_written(lake, action):
    files_before = set(list_data_files(lake.root))
    action()
    return sum(
        pq.read_metadata(file).num_rows
        for file in set(list_data_files(lake.root)) - files_before
    )


def test_new_game_writes_only_two_team_rows_and_one_ledger_entry_per_query(
    lake, arrive
):
    arrive(
        *[
            make_game_report(n, f"H{n % 300}", f"A{n % 7}", 2, 1, day=n % 90)
            for n in range(2_000)
        ]
    )
    assert count_rows_written(
        lake, lambda: arrive(make_game_report(-1, "H0", "A0", 2, 1, day=9))
    ) == 2 * (2 + 1)


def test_stint_upsert_writes_only_one_row_and_the_leaderboard(spark, lake):
    def make_points_df(*rows):
        stints_df = spark.createDataFrame(
            rows, "player_id STRING, ingest_date STRING, pts DOUBLE"
        )
        return stints_df.selectExpr("*", "2025 AS season", "'BOS' AS team")

    leaderboard.rank_batch(
        make_points_df(*[(f"p{n}", "2026-01", n / 2) for n in range(2_000)]), lake, 0, 2
    )
    updates = [
        ("p5", 5_000.0, "p5 p1999"),
        ("p1999", 0.0, "p5 p1998"),
        ("new", 1.0, "p5 p1998"),
    ]
    for batch_id, (player_id, pts, expected_leaders) in enumerate(updates, start=1):
        run_batch = partial(
            leaderboard.rank_batch,
            make_points_df((player_id, "2026-02", pts)),
            lake,
            batch_id,
            2,
        )
        assert count_rows_written(lake, run_batch) == 1 + 2
        leaderboard_df = leaderboard.read_leaderboard(spark, lake).select(
            "place", "player_id"
        )
        assert_rows(leaderboard_df, enumerate(expected_leaders.split(), start=1))


def test_new_csv_line_writes_only_one_silver_row(spark, lake):
    def run_batch(batch_id, num_players):
        text = make_csv(
            PLAYER_CSV.schema.names,
            [make_stint(n, 2025, "BOS") for n in range(num_players)],
        )
        files_df = frame(
            spark,
            BRONZE_FILES_SCHEMA,
            [make_raw_file(batch_id, PLAYER_CSV.file_name, text)],
        )
        ingest.clean_batch(files_df, lake, batch_id)

    run_batch(0, 2_000)
    assert count_rows_written(lake, lambda: run_batch(1, 1)) == 1


@pytest.mark.parametrize("files", [1, 2, 16])
def test_replay_preserves_source_order_and_limits_batch_size(
    spark, lake, tmp_path, files
):
    source_ids = random.Random(1).sample(range(10**9), 3_200)
    folder = tmp_path / "table"
    folder.mkdir()
    for index, ids in enumerate(np.array_split(source_ids, files)):
        pq.write_table(
            pa.table({"id": ids}), file := folder / f"{files - index}.parquet"
        )
        os.utime(file, (1 + index,) * 2)
    total_bytes = sum(file.stat().st_size for file in folder.iterdir())
    conf_before, batches = spark.conf.getAll, []

    def record_batch(batch_df, *_):
        batches.append({row.id for row in batch_df.collect()})

    feed = runner.replay(
        spark, str(folder), spark.range(0).schema, batch_bytes=total_bytes // 5
    )
    runner.await_termination(
        runner.start_foreach_batch(feed, record_batch, lake, "order", None)
    )
    assert max(map(len, batches)) <= len(source_ids) / 5 + 1
    offsets = [0, *accumulate(map(len, batches))]
    assert batches == [set(source_ids[start:end]) for start, end in pairwise(offsets)]
    assert offsets[-1] == len(source_ids) and spark.conf.getAll == conf_before
