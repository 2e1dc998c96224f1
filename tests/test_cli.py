"""End-to-end CLI tests, from ZIP archives on disk to query results."""

import os

import pytest

from hooplake.cli import main
from hooplake.schemas import GAME_LOG_FILE, PLAYERS
from hooplake.sources.readers import scan_all_snapshots
from hooplake.streaming.intake import read_reports
from tests import samples
from tests.samples import (
    PLAYER_CSV,
    RATINGS_CSV,
    make_team_season,
    make_csv,
    make_stint,
)
from tests.support import assert_rows

GAME_JSON = """{"game_id": 1, "revision": 1, "lg": "L", "season": 2016, "game_date": "2016-01-02",
    "home": {"team": "BOS", "pts": 2}, "away": {"team": "LAL", "pts": 1}}""".replace(
    "\n", ""
)


@pytest.fixture
def downloads(tmp_path):
    stints = [
        make_stint("a", 2016, team, pts=pts)
        for team, pts in [("BOS", 1), ("LAL", 2), ("2TM", 3)]
    ]
    members = [
        (PLAYER_CSV.file_name, make_csv(PLAYER_CSV.schema.names, stints)),
        (
            RATINGS_CSV.file_name,
            make_csv(
                RATINGS_CSV.schema.names, [make_team_season("BOS", 2016, o_rtg=99)]
            ),
        ),
        (GAME_LOG_FILE, GAME_JSON),
    ]
    archive_path = tmp_path / "downloads" / "feed" / "stats.zip"
    archive_path.parent.mkdir(parents=True)
    archive_path.write_bytes(samples.make_zip(members))
    os.utime(archive_path, (samples.utc(2016, 2, 1).timestamp(),) * 2)
    return tmp_path / "downloads"


def run_cli(spark, command, *extra_args):
    assert main([*command.split(), *extra_args], spark) == 0


def test_monthly_command_publishes_queryable_gold(spark, lake, downloads, capsys):
    run_cli(spark, f"monthly --lake {lake.root} --downloads {downloads}")
    run_cli(
        spark, f"sql --lake {lake.root}", "SELECT sum(pts) AS pts FROM gold_players"
    )
    assert "|3.0|" in capsys.readouterr().out


def test_stages_run_individually(spark, lake, downloads, tmp_path):
    stages = [
        f"land --downloads {downloads}",
        "clean players --month 2016-02",
        "clean teams --month 2016-02",
    ]
    for stage in [
        *stages,
        "clean-games",
        "refresh",
        "merge",
        "marts",
        "register --database staged",
    ]:
        run_cli(spark, f"{stage} --lake {lake.root}")
    performance = spark.table("staged.team_performance_table").select(
        "team", "wins", "o_rtg"
    )
    assert_rows(performance, [("BOS", 1, 99.0), ("LAL", 0, None)])
    assert spark.table("staged.gold_players").count() == 2

    run_cli(
        spark,
        f"publish players --season 2016 --silver-path {lake.silver} --gold-path {tmp_path}/p",
    )
    run_cli(
        spark,
        f"backfill teams --silver-path {lake.silver} --gold-path {tmp_path}/t",
    )
    assert [spark.read.parquet(f"{tmp_path}/{name}").count() for name in "pt"] == [2, 1]


def test_cleans_raw_files_with_or_without_feed_directories(spark, lake, tmp_path):
    def make_points_csv(*values):
        rows = [
            make_stint(player, 2016, "BOS", pts=pts)
            for player, pts in zip("ab", values)
        ]
        return make_csv(PLAYER_CSV.schema.names, rows)

    files = {
        f"ingest_date=2016-01/{PLAYER_CSV.file_name}": make_points_csv(1),
        f"ingest_date=2016-01/{GAME_LOG_FILE}": GAME_JSON,
        f"_early/bronze/stats/ingest_date=2016-02/{PLAYER_CSV.file_name}": make_points_csv(
            2, 3
        ),
        f"late/ingest_date=2016-02/{PLAYER_CSV.file_name}": make_points_csv(4),
        f"late/ingest_date=2016-02/{RATINGS_CSV.file_name}": "",
        "late/ingest_date=2016-02/player totals.csv": make_points_csv(5),
    }
    for name, text in files.items():
        (tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / name).write_text(text)
    path_args = f"--lake {lake.root} --raw-folder {tmp_path}/raw"

    def read_silver_points():
        return scan_all_snapshots(spark, lake, PLAYERS).select("ingest_date", "pts")

    run_cli(spark, f"clean players --month 2016-01 {path_args}")
    assert_rows(read_silver_points(), [("2016-01", 1.0)])
    run_cli(spark, f"clean-all --months 2016-02 {path_args}")
    assert_rows(
        read_silver_points(), [("2016-01", 1.0), ("2016-02", 4.0), ("2016-02", 3.0)]
    )
    assert spark.read.parquet(lake.silver_table("gamedata")).count() == 1
    rejects = spark.read.parquet(lake.quarantine("teamdata")).select("feed", "problem")
    assert_rows(rejects, [("late", "missing_columns")])
    assert not os.path.exists(lake.snapshot("2016-02", "teamdata"))
    assert (
        main(f"clean-all --lake {lake.root} --raw-folder {lake.silver}".split(), spark)
        == 1
    )


def test_lists_and_restores_bronze_versions(spark, lake, downloads, capsys):
    run_cli(spark, f"land --lake {lake.root} --downloads {downloads}")
    run_cli(spark, f"versions --lake {lake.root}")
    assert capsys.readouterr().out.count("true") == 3
    run_cli(
        spark,
        f"restore 2016-01-31 --lake {lake.root} --feed feed --file-name",
        GAME_LOG_FILE,
    )
    assert capsys.readouterr().out.count("no_earlier_version") == 1


def test_failed_quality_check_reports_error_and_exits_nonzero(
    spark, lake, downloads, capsys
):
    assert (
        main(
            f"monthly --lake {lake.root} --downloads {downloads} --last 2017".split(),
            spark,
        )
        == 1
    )
    assert "no rows for season 2017" in capsys.readouterr().err


def test_finds_latest_file_on_disk_or_in_listing(spark, hostile_dir, capsys):
    run_cli(spark, f"latest-file {hostile_dir}")
    assert capsys.readouterr().out.strip().endswith(".parquet")
    listing_path = f"{hostile_dir}/lake_objects.parquet"
    run_cli(spark, f"latest-file a/silver --listing {listing_path}")
    assert capsys.readouterr().out.startswith("a/silver/")
    assert main(f"latest-file a/bronze --listing {listing_path}".split(), spark) == 1


def test_queries_and_streams_run_by_name(spark, lake, hostile_dir, tmp_path):
    run_cli(
        spark, f"query deduplicate --data-dir {hostile_dir} --output {tmp_path}/games"
    )
    run_cli(spark, f"stream intake --lake {lake.root} --feed {tmp_path}/games")
    assert_rows(read_reports(spark, lake), spark.read.parquet(f"{tmp_path}/games"))
