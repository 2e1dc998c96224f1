"""Tests for readers, writers, file listings and the catalog."""

import os
from functools import partial
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from hooplake.operators import filters
from hooplake.operators.cleansing import deduplicate
from hooplake.operators.quality import QualityError
from hooplake.plans.refresh import refresh_gold
from hooplake.schemas import PLAYERS, TEAMS
from hooplake.session import temporary_settings
from hooplake.sources import catalog, changelog, listing, readers, storage, writers
from hooplake.sources.lake import Lake
from tests.samples import (
    PLAYER_TOTALS_SCHEMA,
    TEAM_SEASONS_SCHEMA,
    make_team_season,
    frame,
    make_stint,
)
from tests.support import assert_rows, list_data_files


def test_csv_is_read_as_nullable_strings(spark, tmp_path):
    (tmp_path / "a b.csv").write_text('name,g\n"Bo ""B"", Jr.",082\nNA,\n"", 7\n')
    assert_rows(
        readers.scan_csv(spark, str(tmp_path)),
        [('Bo "B", Jr.', "082"), (None, None), (None, " 7")],
    )


def test_csv_files_with_mismatched_column_order_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,g\nAl,1\n")
    (tmp_path / "b.csv").write_text("g,name\n2,Bo\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        readers.scan_csv(spark, str(tmp_path)).collect()


def test_reads_json_lines_and_multiline_json(spark, tmp_path):
    (tmp_path / "lines.json").write_text(
        '{"id": 1, "pts": "NA", "x": 0}\n{"id": 2, "pts": 9}\n'
    )
    (tmp_path / "whole.json").write_text('[\n{"id": 3,\n"pts": 4}\n]')
    scan = partial(readers.scan_json, spark, schema="id INT, pts INT")
    assert_rows(scan(f"{tmp_path}/lines.json"), [(1, None), (2, 9)])
    assert_rows(scan(f"{tmp_path}/whole.json", multi_line=True), [(3, 4)])


def test_snapshot_includes_all_files_for_one_month_and_dataset(spark, lake):
    for month, player_ids in [("2026-01", "a"), ("2026-02", "bc")]:
        players_df = frame(
            spark,
            PLAYER_TOTALS_SCHEMA,
            [make_stint(p, 2025, f"00{n}") for n, p in enumerate(player_ids)],
        )
        writers.write_silver(
            players_df.drop("ingest_date"),
            lake,
            month,
            PLAYERS.name,
            PLAYERS.partition_by,
        )
    writers.write_silver(spark.range(1), lake, "2026-03", TEAMS.name)

    def scan(path, month):
        return readers.scan_snapshot(spark, path, month, PLAYERS).select(*PLAYERS.key)

    assert_rows(scan(lake.silver, None), [("b", 2025, "000"), ("c", 2025, "001")])
    assert_rows(scan(lake.silver, "2026-01"), [("a", 2025, "000")])
    assert_rows(
        scan(lake.snapshot("2026-01", PLAYERS.name), None), [("a", 2025, "000")]
    )
    with pytest.raises(QualityError, match="no Parquet file"):
        scan(lake.silver, "2026-03")


def test_finds_latest_parquet_file_in_folder(spark, tmp_path):
    (tmp_path / "x").mkdir()
    for name, mtime in {
        "a.parquet": 1,
        "x/c.parquet": 2,
        "x/b.parquet": 2,
        "d.txt": 3,
    }.items():
        (tmp_path / name).write_text("made-up content")
        os.utime(tmp_path / name, (mtime, mtime))
    files_df = listing.list_files(spark, str(tmp_path))
    assert files_df.count() == 3
    assert listing.latest_file_in(files_df, f"file:{tmp_path}").endswith("x/b.parquet")
    with pytest.raises(QualityError):
        listing.latest_file_in(files_df, f"file:{tmp_path}/a")
    for prefix, suffix in [(tmp_path, ".csv"), (tmp_path / "absent", ".parquet")]:
        with pytest.raises(QualityError):
            listing.list_files(spark, str(prefix), suffix)


def test_listing_and_latest_file_include_empty_and_hidden_files(spark, tmp_path):
    for mtime, (name, content) in enumerate([("a", "x"), ("_b", "x"), ("empty", "")]):
        (tmp_path / f"{name}.parquet").write_text(content)
        os.utime(tmp_path / f"{name}.parquet", (mtime, mtime))
    files_df = listing.list_files(spark, str(tmp_path))
    assert files_df.count() == 3
    assert listing.latest_file(files_df).first().object_key.endswith("empty.parquet")


def test_overwrite_replaces_only_written_partitions(spark, tmp_path):
    def write(*rows):
        df = spark.createDataFrame(list(rows), "v STRING, season INT, team STRING")
        writers.overwrite_partitions(df, str(tmp_path), ["season", "team"])

    write(("old", 2016, "BOS"), ("old", 2016, "LAL"), ("old", 2017, "BOS"))
    write(("new", 2016, "BOS"))
    expected = [("new", 2016, "BOS"), ("old", 2016, "LAL"), ("old", 2017, "BOS")]
    assert_rows(readers.scan_parquet(spark, str(tmp_path)), expected)


def merge(spark, path, *rows):
    updates_df = spark.createDataFrame(list(rows), "id STRING, version INT, season INT")
    writers.merge_into(
        updates_df,
        str(path),
        "season",
        partial(deduplicate, keys=["id", "season"], prefer=["version"]),
    )


@pytest.mark.parametrize("most_listed", [filters.MOST_LISTED, 1])
def test_merge_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch, most_listed
):
    monkeypatch.setattr(filters, "MOST_LISTED", most_listed)
    merge(spark, tmp_path, ("a", 2, 2016), ("b", 1, 2016), ("c", 1, 2017))
    unaffected_files = list_data_files(tmp_path / "season=2017")
    merge(spark, tmp_path, ("a", 1, 2016), ("b", 2, 2016), ("d", 1, 2018))
    expected = [("a", 2, 2016), ("b", 2, 2016), ("c", 1, 2017), ("d", 1, 2018)]
    assert_rows(readers.scan_parquet(spark, str(tmp_path)), expected)
    assert list_data_files(tmp_path / "season=2017") == unaffected_files
    assert not list_data_files(tmp_path / "_journal")


def test_merge_recovers_from_partial_overwrite_without_data_loss(
    spark, tmp_path, monkeypatch
):
    def fail_after_partial_overwrite(merged_df, path, partition_by, *_):
        merged_df.filter("id = 'b'").write.parquet(path, "overwrite", partition_by)
        raise ConnectionError("made-up outage")

    merge(spark, tmp_path, ("a", 1, 2016), ("b", 1, 2016))
    overwrite_conf = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    with temporary_settings(
        spark, overwrite_conf
    ), monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(writers, "overwrite_partitions", fail_after_partial_overwrite)
        merge(spark, tmp_path, ("b", 2, 2016))
    assert_rows(readers.scan_parquet(spark, str(tmp_path)), [("b", 2, 2016)])

    merge(spark, tmp_path, ("b", 3, 2016))
    merge(spark, tmp_path, ("c", 1, 2016))
    assert_rows(
        readers.scan_parquet(spark, str(tmp_path)),
        [("a", 1, 2016), ("b", 3, 2016), ("c", 1, 2016)],
    )


def test_gold_tables_can_be_queried_by_name(spark, lake):
    def publish(season):
        players_df = frame(
            spark, PLAYER_TOTALS_SCHEMA, [make_stint("a", season, "BOS", pts="5")]
        )
        teams_df = frame(
            spark, TEAM_SEASONS_SCHEMA, [make_team_season("BOS", season, w="3")]
        )
        refresh_gold(players_df, teams_df, lake, range(season, season + 1))
        catalog.register_tables(spark, lake, "courtside")

    publish(2024)
    publish(2025)
    sql = (
        "SELECT season, pts, w FROM {0}gold_players p JOIN {0}gold_teams USING (season)"
    )
    expected = [(2024, 5.0, 3), (2025, 5.0, 3)]
    assert_rows(spark.newSession().sql(sql.format("courtside.")), expected)
    query_team = partial(
        catalog.query_gold, spark, lake, sql.format("") + " WHERE p.team = :team"
    )
    assert_rows(query_team({"team": "BOS"}), expected)
    assert_rows(query_team({"team": "x' OR '' = '"}), [])


def test_views_and_catalog_reflect_schema_evolution_and_new_lake_location(
    spark, lake, tmp_path
):
    def publish(target_lake, seasons, **extra_columns):
        players_df = frame(
            spark,
            PLAYER_TOTALS_SCHEMA,
            [make_stint("a", season, "BOS") for season in seasons],
        )
        teams_df = frame(
            spark,
            TEAM_SEASONS_SCHEMA,
            [make_team_season("BOS", season) for season in seasons],
        )
        refresh_gold(
            players_df.withColumns(extra_columns), teams_df, target_lake, seasons
        )
        catalog.register_tables(spark, target_lake, "following")

    publish(lake, range(2024, 2026))
    publish(lake, range(2025, 2026), agent=lit("x"))
    expected = [(2024, None), (2025, "x")]
    assert_rows(
        catalog.query_gold(spark, lake, "SELECT season, agent FROM gold_players"),
        expected,
    )
    assert_rows(spark.sql("SELECT season, agent FROM following.gold_players"), expected)
    with pytest.raises(QualityError, match="agent is stored as string"):
        publish(lake, range(2025, 2026), agent=lit(1))

    files_before = list_data_files(lake.root)
    publish(Lake(str(tmp_path / "other lake")), range(2020, 2021), agent=lit("y"))
    assert_rows(
        spark.sql("SELECT season, agent FROM following.gold_players"), [(2020, "y")]
    )
    assert list_data_files(lake.root) == files_before


def test_changelog_compacts_and_handles_failed_and_duplicate_appends(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changelog, "FAN_IN", 3)
    log = changelog.ChangeLog(
        spark, str(tmp_path), "k INT, n LONG", changelog.sum_by_key(["k"])
    )
    for batch_id in range(12):
        changes_df = spark.sql(
            f"VALUES (0, 1L), (1, {(-1) ** batch_id}L) AS changes (k, n)"
        )
        if batch_id in (3, 8):
            with pytest.raises(Exception, match="made-up outage"):
                log.append(
                    changes_df.withColumn("n", raise_error("made-up outage")), batch_id
                )
            assert_rows(log.current().filter("k = 0"), [(0, batch_id)])
        log.append(changes_df, batch_id)
        log.append(changes_df, batch_id)
    assert_rows(log.current(), [(0, 12)])
    assert len({os.path.dirname(file) for file in log.changes().inputFiles()}) == 2
    assert (
        len({file.parent for file in list_data_files(tmp_path)})
        == 2 + len(log.superseded())
        == 4
    )


def test_staged_dataframe_uses_checkpoint_dir_and_cleans_up_on_exit(
    spark, tmp_path, monkeypatch
):
    get_conf = spark.conf.get
    overrides = {"spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(
        spark.conf, "get", lambda key, *args: overrides.get(key) or get_conf(key, *args)
    )
    with storage.StagedDataFrame(spark.range(1, numPartitions=1)) as staged_df:
        assert staged_df.count() == len(list_data_files(tmp_path)) == 1
    assert not list(tmp_path.iterdir())


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.create_scratch_path(SimpleNamespace(sparkContext=sc, conf={}), "step")
