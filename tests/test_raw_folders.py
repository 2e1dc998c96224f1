"""Tests for listing and reading the plain files in a raw folder."""

import os
from contextlib import contextmanager
from uuid import uuid4

import pytest
from pyspark.sql.functions import collect_list, spark_partition_id

from hooplake.plans.silver import csv_lines
from hooplake.schemas import GAME_LOG_FILE, PLAYERS
from hooplake.session import temporary_settings
from hooplake.sources.folders import scan_raw_folder
from hooplake.sources.raw_files import parse_csv_files
from hooplake.sources.storage import Location
from tests.support import assert_rows, executed_plan

PLAYER_FILE = "Player Totals.csv"


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def write_feeds(folder, count):
    names = [
        f"{n}/bronze/stats/ingest_date=2026-01/{GAME_LOG_FILE}" for n in range(count)
    ]
    write_files(folder, {name: b"%d" % n for n, name in enumerate(names)})
    return [(str(n), "2026-01", GAME_LOG_FILE, str(n)) for n in range(count)]


@pytest.fixture(params=["local", "mounted"])
def address(request, spark):
    """Return a function that converts a folder to a local path or a Hadoop-only ViewFS URI."""

    def mount_viewfs(folder):
        mount_table = f"m{uuid4().hex}"
        hadoop_conf = spark._jsc.hadoopConfiguration()
        hadoop_conf.set(
            f"fs.viewfs.mounttable.{mount_table}.link./in", folder.parent.as_uri()
        )
        return f"viewfs://{mount_table}/in/{folder.name}"

    return str if request.param == "local" else mount_viewfs


@contextmanager
def counted_tasks(spark):
    sc = spark.sparkContext
    job_group = uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job_id in tracker.getJobIdsForGroup(job_group):
        stages = map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        task_counts += [stage.numCompletedTasks for stage in stages if stage]


def test_many_small_files_use_few_tasks(spark, tmp_path, address):
    expected = write_feeds(tmp_path, 100 * spark.sparkContext.defaultParallelism)
    with counted_tasks(spark) as task_counts:
        assert_rows(scan_raw_folder(spark, address(tmp_path)), expected)
    assert 0 < sum(task_counts) < len(expected) / 4


def test_wide_and_deep_folders_use_distributed_listing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        Location, "walk", lambda _: pytest.fail("one process walks the folder")
    )
    deep_path = "/".join("d" * 150)
    write_files(tmp_path, {f"{deep_path}/ingest_date=2026-02/{GAME_LOG_FILE}": b"deep"})
    expected = [
        *write_feeds(tmp_path, 200),
        (deep_path, "2026-02", GAME_LOG_FILE, "deep"),
    ]
    assert_rows(scan_raw_folder(spark, str(tmp_path)), expected)


def test_scan_includes_hidden_empty_and_special_character_files(
    spark, tmp_path, address
):
    # The contents are synthetic; one file is deliberately invalid UTF-8.
    feeds = {
        "": ("", b"plain\r\n"),
        "_new/": ("_new", b"\xef\xbb\xbfmarked"),
        ".old/bronze/stats/": (".old", b""),
        "[1] {50%}*/": ("[1] {50%}*", b"\xff\x00"),
        "a%2Fb+c/north/": ("a/b+c/north", b"nested"),
    }
    files = {
        f"{prefix}ingest_date=2026%2D01/{PLAYER_FILE}": body
        for prefix, (_, body) in feeds.items()
    }
    ignored = {
        PLAYER_FILE: b"no month",
        "ingest_date=2026-01/Coaches.csv": b"no known kind",
    }
    write_files(tmp_path / "raw 100%", files | ignored)
    files_df = scan_raw_folder(spark, address(tmp_path / "raw 100%"))
    assert files_df.dtypes == [
        (n, "string") for n in ("feed", "ingest_date", "file_name", "body")
    ]
    assert_rows(
        files_df.withColumn("body", files_df.body.cast("binary")),
        [(feed, "2026-01", PLAYER_FILE, body) for feed, body in feeds.values()],
    )


def test_folder_without_raw_files_returns_no_rows(spark, tmp_path, address):
    write_files(tmp_path, {os.fsdecode(b"ingest_date=2026-01/\xe9.txt"): b"other"})
    assert scan_raw_folder(spark, address(tmp_path)).collect() == []


def test_filters_prune_files_before_reading(spark, tmp_path, address):
    matching = f"ingest_date=2026-01/{PLAYER_FILE}"
    pruned = [
        f"ingest_date=2026-02/{PLAYER_FILE}",
        f"ingest_date=2026-01/{GAME_LOG_FILE}",
    ]
    write_files(tmp_path, dict.fromkeys([matching, *pruned], b"text"))
    files_df = scan_raw_folder(spark, address(tmp_path))
    for name in pruned:
        (tmp_path / name).unlink()
    filtered_df = files_df.filter(
        f"ingest_date = '2026-01' AND file_name = '{PLAYER_FILE}'"
    )
    assert_rows(filtered_df.select("body"), [("text",)])


def test_selecting_ingest_date_does_not_open_files(spark, tmp_path):
    name = f"ingest_date=2026-01/{PLAYER_FILE}"
    files_df = scan_raw_folder(spark, write_files(tmp_path, {name: b"text"}))
    (tmp_path / name).unlink()
    assert_rows(files_df.select("ingest_date").distinct(), [("2026-01",)])


def test_parsing_reads_each_file_once(spark, tmp_path):
    folder = write_files(tmp_path, {f"ingest_date=2026-01/{PLAYER_FILE}": b"text"})
    plan = executed_plan(csv_lines(scan_raw_folder(spark, folder), PLAYERS))
    assert plan.count("read_files(") == 1


def test_small_files_are_parsed_without_a_shuffle(spark, tmp_path):
    folder = write_files(tmp_path, {f"ingest_date=2026-01/{PLAYER_FILE}": b"text"})
    plan = executed_plan(csv_lines(scan_raw_folder(spark, folder), PLAYERS))
    downstream_plan, read_call, _ = plan.partition("read_files(")
    assert read_call and "Exchange" not in downstream_plan


def test_only_large_files_are_repartitioned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hooplake.sources.folders._SMALL_FILE_BYTES", 100_000)
    line_counts = {"large": 50_000, "small": 10_000}
    bodies = {feed: b"a,b\n" + b"1,2\n" * n for feed, n in line_counts.items()} | {
        "empty": b""
    }
    write_files(
        tmp_path,
        {f"{f}/ingest_date=2026-01/{PLAYER_FILE}": b for f, b in bodies.items()},
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lines_df = parse_csv_files(scan_raw_folder(spark, str(tmp_path)), ["b"])
        counts_df = lines_df.groupBy("feed", spark_partition_id()).count()
        partition_sizes = dict(
            counts_df.groupBy("feed").agg(collect_list("count")).collect()
        )
    assert partition_sizes["small"] == [10_000] and partition_sizes["empty"] == [1]
    assert (
        sum(partition_sizes["large"]) == 50_000
        and max(partition_sizes["large"]) < 25_000
    )


def test_files_exceeding_buffer_limits_are_not_truncated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hooplake.sources.file_tree._BUFFER_ROWS", 3)
    monkeypatch.setattr("hooplake.sources.file_tree._BUFFER_BYTES", 2)
    expected = write_feeds(tmp_path, 120)
    assert_rows(scan_raw_folder(spark, str(tmp_path)), expected)
