"""Tests for cleaning raw files into Silver. The malformed lines are synthetic test data."""

import json
import re
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from hooplake.operators import joins
from hooplake.operators.cleansing import impute_missing
from hooplake.operators.quality import QualityError
from hooplake.plans import silver
from hooplake.queries.ingest import silver_rejection_report
from hooplake.schemas import CSV_FILE_SPECS, GAME_LOG_FILE, GAMES, PLAYERS, TEAMS
from hooplake.sources.readers import scan_all_snapshots, scan_parquet
from hooplake.streaming.ingest import clean_batch
from tests import brute_force
from tests.samples import (
    BRONZE_FILES_SCHEMA,
    PER_GAME_CSV,
    PLAYER_CSV,
    RATINGS_CSV,
    make_team_season,
    make_csv,
    frame,
    make_raw_file,
    make_stint,
)
from tests.support import assert_rows, list_data_files


def make_raw_csv_file(file_id, spec, rows, tail="", month="2026-02"):
    return make_raw_file(
        file_id, spec.file_name, make_csv(spec.schema.names, rows) + tail, month
    )


def clean_and_read_snapshots(
    spark, lake, files, dataset=PLAYERS, month="2026-02", **options
):
    silver.bronze_to_silver(
        frame(spark, BRONZE_FILES_SCHEMA, files), lake, month, dataset, **options
    )
    return scan_all_snapshots(spark, lake, dataset)


def test_deduplicates_by_highest_file_id_and_line_and_quarantines_invalid_input(
    spark, lake
):
    rows = [
        make_stint("a", 2025, "BOS", pts=1),
        make_stint("a", "2025.0", "BOS", pts=2),
        make_stint("NA", 2025, "BOS"),
    ]
    files = [
        make_raw_csv_file(2, PLAYER_CSV, rows, tail='\nshort,line\n"open\n'),
        make_raw_csv_file(
            1,
            PLAYER_CSV,
            [make_stint("a", 2025, "BOS ", pts=3), make_stint("a", 2025, "BOS", pts=4)],
        ),
        make_raw_file(3, PLAYER_CSV.file_name, "player_id,season,team\na,2025,BOS\n"),
        make_raw_file(4, "player totals.csv", "not,this,kind"),
    ]
    for _ in range(2):
        assert_rows(
            clean_and_read_snapshots(spark, lake, files).select("team", "pts"),
            [("BOS", 2.0), ("BOS ", 3.0)],
        )
        rejected_df = scan_parquet(spark, lake.quarantine(PLAYERS.name)).select(
            "file_id", "line_no", "problem"
        )
        line_errors = [
            (2, 4, "missing_key"),
            (2, 6, "field_count"),
            (2, 7, "open_quote"),
        ]
        assert_rows(rejected_df, [*line_errors, (3, 1, "missing_columns")])
    assert list_data_files(
        f"{lake.root}/silver/ingest_date=2026-02/playerdata/season=2025/team=BOS"
    )


def test_rejection_counts_match_python_reference(spark, any_dir):
    def get_json_error(line):
        try:
            value = json.loads(line)
        except ValueError:
            return "not_an_object"
        if not isinstance(value, dict):
            return "not_an_object"
        return None if type(value.get("game_id")) is int else "missing_key"

    def get_csv_error(header, line, spec, key):
        fields = brute_force.csv_fields(line)
        if fields is None:
            return "open_quote"
        if len(fields) != len(brute_force.csv_fields(header)):
            return "field_count"
        return (
            None
            if brute_force.clean_csv([f"{header}\n{line}"], spec.schema, key)
            else "missing_key"
        )

    specs = {
        s.file_name: (s, d.key)
        for d in (PLAYERS, TEAMS)
        for s in CSV_FILE_SPECS[d.name]
    }
    expected = []
    for file in brute_force.table(any_dir, "bronze_files"):
        name, errors = file["file_name"], []
        header, *lines = re.split(r"\r?\n", file["body"].removeprefix("\ufeff"))
        if name == GAME_LOG_FILE:
            errors = [get_json_error(line) for line in [header, *lines] if line]
        elif name in specs and set(specs[name][0].schema.names) - set(
            brute_force.csv_fields(header)
        ):
            errors = ["missing_columns"]
        elif name in specs:
            errors = [
                get_csv_error(header, line, *specs[name]) for line in lines if line
            ]
        counts = Counter(filter(None, errors)).items()
        expected += [
            (file["feed"], file["ingest_date"], name, *count) for count in counts
        ]
    assert_rows(silver_rejection_report(spark, any_dir), expected)


def test_rerun_fully_overwrites_only_the_target_month(spark, lake):
    january = make_raw_csv_file(
        1, PLAYER_CSV, [make_stint("jan", 2025, "BOS")], month="2026-01"
    )
    clean_and_read_snapshots(spark, lake, [january], month="2026-01")
    clean_and_read_snapshots(
        spark,
        lake,
        [
            january,
            make_raw_csv_file(2, PLAYER_CSV, [make_stint("withdrawn", 2024, "LAL")]),
        ],
    )
    silver_df = clean_and_read_snapshots(
        spark,
        lake,
        [january, make_raw_csv_file(2, PLAYER_CSV, [make_stint("feb", 2025, "BOS")])],
    )
    assert_rows(
        silver_df.select("ingest_date", "player_id"),
        [("2026-01", "jan"), ("2026-02", "feb")],
    )


@pytest.mark.parametrize("month", ["", "../x y", "50%"])
def test_path_unsafe_month_stays_in_its_partition_directory(spark, lake, month):
    file = make_raw_csv_file(1, PLAYER_CSV, [make_stint("a", 2025, "BOS")], month=month)
    assert_rows(
        clean_and_read_snapshots(spark, lake, [file], month=month).select(
            "ingest_date"
        ),
        [(month,)],
    )


@pytest.mark.parametrize(
    "files", [[], [make_raw_csv_file(1, PLAYER_CSV, [make_stint(None, 2025, "BOS")])]]
)
def test_no_valid_rows_raises_and_leaves_silver_unchanged(spark, lake, files):
    clean_and_read_snapshots(
        spark, lake, [make_raw_csv_file(1, PLAYER_CSV, [make_stint("a", 2025, "BOS")])]
    )
    files_before = list_data_files(lake.silver)
    with pytest.raises(QualityError, match="no usable"):
        clean_and_read_snapshots(spark, lake, files)
    assert list_data_files(lake.silver) == files_before


def test_failed_write_preserves_existing_snapshot(spark, lake):
    def inject_write_failure(df):
        return df.withColumn("pos", raise_error("made-up outage").cast("string"))

    clean_and_read_snapshots(
        spark,
        lake,
        [make_raw_csv_file(1, PLAYER_CSV, [make_stint("kept", 2025, "BOS")])],
    )
    files_before = list_data_files(lake.silver)
    new_files = [make_raw_csv_file(1, PLAYER_CSV, [make_stint("b", 2025, "BOS")])]
    with pytest.raises(Exception, match="made-up outage"):
        clean_and_read_snapshots(spark, lake, new_files, impute=inject_write_failure)
    assert list_data_files(lake.silver) == files_before
    assert_rows(
        scan_all_snapshots(spark, lake, PLAYERS).select("player_id"), [("kept",)]
    )


def test_path_unsafe_team_names_round_trip(spark, lake):
    teams = ["X" * 300, "X" * 301, "/" * 64, "Ö😀", "a\tb", "..", "BOS"]
    teams.append("__HIVE_DEFAULT_PARTITION__")
    file = make_raw_csv_file(
        1, PLAYER_CSV, [make_stint("a", 2025, team) for team in teams]
    )
    assert_rows(
        clean_and_read_snapshots(spark, lake, [file]).select("team"),
        [(team,) for team in teams],
    )
    assert list_data_files(
        f"{lake.snapshot('2026-02', PLAYERS.name)}/season=2025/team=BOS"
    )


def test_batch_and_stream_cannot_write_to_the_same_month(spark, lake):
    def make_files(player_id, month):
        return [
            make_raw_csv_file(
                1, PLAYER_CSV, [make_stint(player_id, 2025, "BOS")], month=month
            )
        ]

    clean_batch(
        frame(spark, BRONZE_FILES_SCHEMA, make_files("streamed", "2026-01")), lake, 0
    )
    clean_and_read_snapshots(spark, lake, make_files("batched", "2026-02"))
    with pytest.raises(QualityError, match="kept by a stream"):
        clean_and_read_snapshots(
            spark, lake, make_files("late", "2026-01"), month="2026-01"
        )
    with pytest.raises(QualityError, match="kept by the batch job"):
        clean_batch(
            frame(spark, BRONZE_FILES_SCHEMA, make_files("late", "2026-02")), lake, 1
        )
    silver_df = scan_all_snapshots(spark, lake, PLAYERS).select("player_id")
    assert_rows(silver_df, [("streamed",), ("batched",)])


def test_rejects_multiple_json_values_per_line_despite_injected_brackets(spark):
    lines = [
        '{"game_id":8}] [{"game_id":9}',
        '{"game_id":8},0] [{}',
        '{"game_id":8},{"game_id":9}',
    ]
    game_log = make_raw_file(
        1, GAME_LOG_FILE, "\n".join([*lines, ' {"game_id": 1, "lg": "]"} '])
    )
    report_df = silver.build_rejection_report(
        frame(spark, BRONZE_FILES_SCHEMA, [game_log])
    )
    assert_rows(report_df.select("problem", "row_count"), [("not_an_object", 3)])


def test_imputation_is_opt_in_and_must_preserve_schema(spark, lake):
    files = [make_raw_csv_file(1, PLAYER_CSV, [make_stint("a", 2025, "BOS")])]
    assert_rows(clean_and_read_snapshots(spark, lake, files).select("gs"), [(None,)])
    imputed_df = clean_and_read_snapshots(
        spark, lake, files, impute=lambda df: impute_missing(df, {"gs": 0})
    )
    assert_rows(imputed_df.select("gs"), [(0,)])
    with pytest.raises(QualityError, match="wrong types"):
        clean_and_read_snapshots(
            spark, lake, files, impute=lambda df: impute_missing(df, {"gs": 0.5})
        )


def test_keeps_teams_present_in_only_one_file_type(spark, lake):
    files = [
        make_raw_csv_file(
            1,
            RATINGS_CSV,
            [
                make_team_season("BOS", 2025, playoffs=" Y"),
                make_team_season("LAL", 2025, playoffs="0"),
            ],
        ),
        make_raw_csv_file(
            2,
            PER_GAME_CSV,
            [
                make_team_season("BOS", 2025, g="82.7"),
                make_team_season("MIA", 2025, g="3"),
            ],
        ),
    ]
    teams_df = clean_and_read_snapshots(spark, lake, files, TEAMS).select(
        "team", "playoffs", "g"
    )
    assert_rows(
        teams_df,
        [("The BOS", True, 82), ("The LAL", False, None), ("The MIA", None, 3)],
    )


@pytest.mark.parametrize("task_lines", [1_000, 1])
def test_deduplication_and_partitioned_write_share_one_shuffle_and_sort(
    spark, lake, write_plans, monkeypatch, task_lines
):
    monkeypatch.setattr(silver, "TASK_LINES", task_lines)
    rows = [
        make_stint(player_id, 2025, "BOS", pts=pts)
        for pts in (1, 2)
        for player_id in ("a", "b", None)
    ]
    silver_df = clean_and_read_snapshots(
        spark, lake, [make_raw_csv_file(1, PLAYER_CSV, rows)]
    )
    assert_rows(silver_df.select("player_id", "pts"), [("a", 2.0), ("b", 2.0)])
    [plan] = [plan for plan in write_plans if "max_by" in plan]
    assert plan.count("Exchange") == 1
    assert re.findall(r"Sort \[(\w+)#[^,]*, (\w+)#", plan) == [("season", "team")]


def test_splits_skewed_partition_and_preaggregates_hot_key(
    spark, lake, write_plans, monkeypatch
):
    monkeypatch.setattr(silver, "TASK_LINES", 200)
    monkeypatch.setattr(joins, "HOT_ROWS", 200)
    other_rows = [make_team_season(f"C{n}", 2025, w=n) for n in range(1_000)] + [
        make_team_season("BOS", None)
    ]
    files = [
        make_raw_csv_file(
            3, RATINGS_CSV, [make_team_season("BOS", 2025, w=n) for n in range(300)]
        ),
        make_raw_csv_file(
            2, RATINGS_CSV, [*other_rows, make_team_season("BOS", 2025, w=-1)]
        ),
        make_raw_csv_file(
            1, PER_GAME_CSV, [make_team_season("BOS", 2025, g=n) for n in range(83)]
        ),
    ]
    teams_df = clean_and_read_snapshots(spark, lake, files, TEAMS).select(
        "team", "w", "g"
    )
    assert_rows(
        teams_df,
        [("The BOS", 299, 82), *[(f"The C{n}", n, None) for n in range(1_000)]],
    )
    assert (
        max(pq.read_metadata(file).num_rows for file in list_data_files(lake.silver))
        < 400
    )
    [plan] = [plan for plan in write_plans if "max_by" in plan]
    assert "partial_max_by" in plan.partition("Exchange rangepartitioning")[2]


def test_latest_game_revision_replaces_entire_record(spark, lake):
    def rebuild_games(*files):
        silver.games_to_silver(frame(spark, BRONZE_FILES_SCHEMA, files), lake)
        games_df = scan_parquet(spark, lake.silver_table(GAMES.name), GAMES.schema)
        return games_df.select(
            "game_id", "season", "game_date", "home_team", "home_pts"
        )

    lines = [
        '{"game_id": 1, "revision": 2, "season": 2025, "home": {"pts": "80", "team": "BOS"}}',
        '{"game_id": 1, "season": 1999}',
        '{"game_id": 2, "revision": 1, "season": "2025", "game_date": "2025-01-31"}',
        '{"game_id": "3", "revision": 1}',
        "",
        '{"game_id": 2, "revision": 5, "sea',
    ]
    january = make_raw_file(9, GAME_LOG_FILE, "\n".join(lines), "2026-01")
    null_season_row = (2, None, date(2025, 1, 31), None, None)
    assert_rows(rebuild_games(january), [(1, 2025, None, "BOS", None), null_season_row])
    correction = make_raw_file(
        1, GAME_LOG_FILE, '{"game_id": 1, "revision": 2, "season": 2026}'
    )
    assert_rows(
        rebuild_games(january, correction),
        [(1, 2026, None, None, None), null_season_row],
    )
    rejected_df = scan_parquet(spark, lake.quarantine(GAMES.name)).select(
        "line", "problem"
    )
    assert_rows(rejected_df, [(lines[3], "missing_key"), (lines[5], "not_an_object")])
    with pytest.raises(QualityError):
        rebuild_games(make_raw_file(1, GAME_LOG_FILE, lines[5]))
