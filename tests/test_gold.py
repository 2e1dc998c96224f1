"""Tests for Gold publishing: trade flags, validation, idempotency, recovery and monthly refresh."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, concat, expr, lit

from hooplake.operators import joins
from hooplake.operators.quality import QualityError
from hooplake.plans import current_stints, gold, marts, refresh
from hooplake.queries.gold import monthly_refresh_end_to_end
from hooplake.schemas import COMBINED_MARKERS, PLAYERS, TEAM_CODES, TEAMS
from hooplake.sources.catalog import query_gold
from hooplake.sources.readers import scan_dataset, scan_parquet, scan_partition
from tests import brute_force, samples
from tests.samples import (
    PLAYER_TOTALS_SCHEMA,
    TEAM_SEASONS_SCHEMA,
    make_team_season,
    frame,
    make_game_report,
    make_stint,
)
from tests.support import assert_rows, list_data_files

SEASONS = range(2024, 2026)
TRADE_ROWS = [
    *[make_stint("a", 2024, "BOS")] * 2,
    *[make_stint("b", 2024, team) for team in ("2TM", "2TM", "LAL", "MIA")],
    make_stint("b", 2025, "MIA"),
    *[make_stint("c", 2024, team) for team in ("5TM", "DEN")],
    *[make_stint("d", 2024, team) for team in ("2TM", "SEA", "CHI")],
    *[make_stint("e", 2024, team) for team in (None, "bos", "BOS ", "4TM")],
    *[make_stint(None, 2024, team) for team in ("3TM", "NYK")],
    *[make_stint("f", season, "BOS") for season in (None, 2023, 2026)],
]
EXPECTED_TRADE_FLAGS = [
    *[("a", 2024, "BOS", 1, 0)] * 2,
    ("b", 2024, "LAL", 1, 1),
    ("b", 2024, "MIA", 1, 1),
    ("b", 2025, "MIA", 1, 0),
    ("c", 2024, "DEN", 1, 0),
    ("d", 2024, "CHI", 1, 1),
    (None, 2024, "NYK", 1, 0),
]


def select_trade_flags(players):
    return players.select(*PLAYERS.key, "team_count", "changed_team")


def read_gold(spark, lake, dataset=PLAYERS):
    return scan_dataset(spark, lake.gold(dataset.name), dataset)


@pytest.fixture
def players(spark):
    return frame(spark, PLAYER_TOTALS_SCHEMA, TRADE_ROWS).drop("ingest_date")


@pytest.fixture
def teams(spark):
    return frame(
        spark,
        TEAM_SEASONS_SCHEMA,
        [make_team_season("BOS", season) for season in SEASONS],
    ).drop("ingest_date")


def test_trade_flag_requires_known_marker_in_same_season(players):
    assert_rows(
        select_trade_flags(gold.build_player_gold(players, SEASONS)),
        EXPECTED_TRADE_FLAGS,
    )
    string_season_df = players.withColumn(
        "season", concat(col("season").cast("string"), lit(".0"))
    )
    assert_rows(
        select_trade_flags(gold.build_player_gold(string_season_df, SEASONS)),
        EXPECTED_TRADE_FLAGS,
    )


def test_team_codes_and_markers_are_configurable(players):
    curated = gold.build_player_gold(
        players, SEASONS, teams=["DEN", "SEA"], markers=["5TM"]
    )
    assert_rows(
        select_trade_flags(curated),
        [("c", 2024, "DEN", 1, 1), ("d", 2024, "SEA", 1, 0)],
    )


def test_publish_preserves_extra_columns_and_requires_schema_columns(
    spark, lake, players, teams
):
    extra_column_df = players.drop("notes").withColumn("shoe.size", lit(48))
    gold.publish_gold(extra_column_df, PLAYERS, lake.gold(PLAYERS.name), SEASONS)
    assert read_gold(spark, lake).columns == [
        *extra_column_df.columns,
        "notes",
        "team_count",
        "changed_team",
    ]
    for dataset, silver in [(PLAYERS, players), (TEAMS, teams)]:
        for column in ("age", "lg"):
            with pytest.raises(QualityError, match=f"missing columns: {column}"):
                gold.publish_gold(
                    silver.drop(column), dataset, lake.gold("unused"), SEASONS
                )
    assert not os.path.exists(lake.gold("unused"))


def test_backfill_matches_per_season_publish_and_is_idempotent(
    spark, lake, players, tmp_path
):
    silver_path = str(tmp_path / "silver")
    gold_path = lake.gold(PLAYERS.name)
    players.repartition(3).write.parquet(silver_path)
    for season in ("2025", "2024"):
        gold.publish_season(spark, PLAYERS, season, silver_path, gold_path)
    assert_rows(select_trade_flags(read_gold(spark, lake)), EXPECTED_TRADE_FLAGS)
    assert (
        gold.backfill_gold(
            spark, PLAYERS, silver_path, gold_path, first=2024, last=2025
        )
        == 8
    )
    assert_rows(select_trade_flags(read_gold(spark, lake)), EXPECTED_TRADE_FLAGS)
    assert scan_partition(spark, gold_path, PLAYERS, season=2024).count() == 7
    assert (
        scan_partition(spark, gold_path, PLAYERS, season=2025, team="BOS").count() == 0
    )


def test_empty_season_blocks_all_writes(spark, lake, players, teams):
    refresh.refresh_gold(players, teams, lake, SEASONS)
    files_before = list_data_files(lake.root)
    only_combined = players.withColumn("team", expr("if(season = 2025, '2TM', team)"))
    with pytest.raises(QualityError, match="playerdata has no rows for season 2025"):
        gold.publish_gold(only_combined, PLAYERS, lake.gold(PLAYERS.name), SEASONS)
    with pytest.raises(QualityError, match="teamdata has no rows for season 2025"):
        refresh.refresh_gold(
            players, teams.filter("season = 2024"), lake, SEASONS, seasons_per_step=1
        )
    assert list_data_files(lake.root) == files_before


@pytest.mark.parametrize(
    ("small_write_rows", "passes"), [(gold.SMALL_WRITE_ROWS, 2), (0, 3)]
)
def test_refresh_profiles_snapshot_and_detects_trades_in_one_scan(
    spark, lake, players, teams, monkeypatch, small_write_rows, passes
):
    monkeypatch.setattr(joins, "HOT_ROWS", 1)
    monkeypatch.setattr(gold, "SMALL_WRITE_ROWS", small_write_rows)
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    source = spark.sparkContext.parallelize(players.collect(), 2).map(count_row)
    refresh.refresh_gold(
        spark.createDataFrame(source, players.schema), teams, lake, SEASONS
    )
    assert_rows(select_trade_flags(read_gold(spark, lake)), EXPECTED_TRADE_FLAGS)
    assert rows_read.value == passes * len(TRADE_ROWS)


def test_refresh_rejects_snapshot_without_key_columns_or_stints(lake, players, teams):
    only_combined = players.withColumn("team", expr("if(season = 2025, '2TM', team)"))
    for snapshot, message in [
        (players.drop("player_id", "age"), "missing columns: player_id, age"),
        (players.limit(0), "playerdata has no rows for season 2024, 2025"),
        (only_combined, "playerdata has no rows for season 2025"),
    ]:
        with pytest.raises(QualityError, match=message):
            refresh.refresh_gold(snapshot, teams, lake, SEASONS)
    assert not list_data_files(lake.root)


def test_restart_skips_completed_steps(spark, lake, players, teams):
    args = (players, teams, lake, SEASONS, "nightly", 1)
    assert next(refresh.refresh_gold_stepwise(*args)) == range(2024, 2025)
    first_step_files = list_data_files(lake.root)
    assert_rows(read_gold(spark, lake, TEAMS).select("season"), [(2024,)])

    refresh.refresh_gold(*args)
    full_run_files = list_data_files(lake.root)
    assert set(first_step_files) < set(full_run_files)
    refresh.refresh_gold(*args)
    assert list_data_files(lake.root) == full_run_files
    assert_rows(select_trade_flags(read_gold(spark, lake)), EXPECTED_TRADE_FLAGS)

    refresh.refresh_gold(players, teams, lake, SEASONS, "another run", 1)
    assert not set(full_run_files) & set(list_data_files(lake.root))
    assert_rows(select_trade_flags(read_gold(spark, lake)), EXPECTED_TRADE_FLAGS)


def test_monthly_refresh_matches_python_reference(spark, any_dir):
    downloads = brute_force.table(any_dir, "source_archives")
    month = f"{max(row['downloaded_at'] for row in downloads):%Y-%m}"
    bronze_files = sorted(brute_force.land(downloads).items())

    def build_silver(csv_spec, dataset):
        bodies = [
            content.decode()
            for key, (_, content) in bronze_files
            if key[1:] == (month, csv_spec.file_name)
        ]
        return brute_force.clean_csv(bodies, csv_spec.schema, dataset.key)

    silver = build_silver(samples.PLAYER_CSV, PLAYERS)
    team_row_counts = Counter(
        (row["season"], row["abbreviation"])
        for row in build_silver(samples.RATINGS_CSV, TEAMS).values()
    )
    traded = {
        (player, season) for player, season, team in silver if team in COMBINED_MARKERS
    }
    rosters = defaultdict(list)
    for (player, season, team), row in silver.items():
        if 2016 <= season <= 2026 and team in TEAM_CODES:
            rosters[season, team].append(((player, season) in traded, row["pts"]))
    expected = []
    for key, roster in rosters.items():
        points = [pts for _, pts in roster if pts is not None]
        traded_count = sum(flag for flag, _ in roster)
        expected.append(
            (
                *key,
                len(roster),
                traded_count,
                sum(points) if points else None,
                team_row_counts[key],
            )
        )
    assert_rows(monthly_refresh_end_to_end(spark, any_dir), expected)


@pytest.mark.parametrize("run_id", [None, "february"])
def test_monthly_refresh_recovers_from_failure_at_each_stage(
    spark, lake, monkeypatch, run_id
):
    team_rows = [make_team_season("BOS", season) for season in SEASONS]
    files = [(samples.PLAYER_CSV, TRADE_ROWS), (samples.RATINGS_CSV, team_rows)]
    archive = samples.make_zip(
        [
            (spec.file_name, samples.make_csv(spec.schema.names, rows))
            for spec, rows in files
        ]
    )
    downloads = frame(
        spark,
        samples.SOURCE_ARCHIVES_SCHEMA,
        [samples.make_download(1, samples.utc(2025, 2, 1), archive)],
    )

    for stage in ("land_archives", "bronze_to_silver", "write_gold"):

        def run_then_fail(*args, run_stage=getattr(refresh, stage), **kwargs):
            run_stage(*args, **kwargs)
            raise ConnectionError("made-up outage")

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(refresh, stage, run_then_fail)
            refresh.monthly_refresh(downloads, lake, first=2024, run_id=run_id)

    assert (
        refresh.monthly_refresh(downloads, lake, first=2024, run_id=run_id) == "2025-02"
    )
    # Silver cleansing drops the duplicate row and the row with a null player_id.
    assert_rows(
        select_trade_flags(read_gold(spark, lake)),
        {row for row in EXPECTED_TRADE_FLAGS if row[0] is not None},
    )
    assert read_gold(spark, lake, TEAMS).count() == 2


def test_dropped_rows_are_quarantined_with_reason(spark, lake):
    for _ in range(2):
        counts = gold.audit_row_outcomes(
            frame(spark, PLAYER_TOTALS_SCHEMA, TRADE_ROWS), lake, SEASONS
        )
    drop_counts = {"season_missing": 1, "season_out_of_range": 2, "team_missing": 1}
    drop_counts |= {"combined_row": 5, "unknown_team": 4}
    assert_rows(
        counts.select("outcome", "row_count"),
        [*drop_counts.items(), ("published", len(EXPECTED_TRADE_FLAGS))],
    )
    quarantined = scan_parquet(spark, lake.quarantine(gold.DROPPED_ROWS))
    assert_rows(quarantined.groupBy("outcome").count(), drop_counts.items())


def test_monthly_merge_is_incremental_and_order_independent(spark, lake):
    rows = [
        make_stint("lost", 2024, "BOS", pts="1", ingest_date="2026-01"),
        make_stint("fixed", 2025, "BOS", g="9", pts="50", ingest_date="2026-01"),
        make_stint("fixed", 2025, "BOS", g="2", pts="NA", notes="corrected"),
        make_stint("fixed", 2025, "BOS", g="1", pts="7"),
    ]
    snapshots = frame(spark, PLAYER_TOTALS_SCHEMA, rows)
    current_stints.merge_new_months(snapshots.filter("ingest_date = '2026-01'"), lake)
    first_run_files = list_data_files(
        f"{lake.silver_table(current_stints.TABLE)}/season=2024"
    )
    current_stints.merge_new_months(snapshots, lake)
    assert (
        list_data_files(f"{lake.silver_table(current_stints.TABLE)}/season=2024")
        == first_run_files
    )
    current_stints.merge_month(snapshots, lake, "2026-01")
    current = current_stints.read_current_stints(spark, lake)
    assert_rows(
        current.select("player_id", "pts", "notes", "first_month", "last_month"),
        [
            ("lost", 1.0, None, "2026-01", "2026-01"),
            ("fixed", None, "corrected", "2026-01", "2026-02"),
        ],
    )


def test_marts_are_overwritten_only_with_non_empty_results(spark, lake, players, teams):
    stints = gold.build_player_gold(players, SEASONS)
    team_seasons = gold.build_team_gold(teams, SEASONS)
    for publish in (marts.publish_career_stats, marts.publish_player_dimension) * 2:
        assert publish(stints, lake).count() == 4
    for season in SEASONS:
        games = frame(
            spark,
            samples.GAME_REPORTS_SCHEMA,
            [make_game_report(1, "BOS", "LAL", 2, 1, season=season)],
        )
        performance = marts.publish_team_performance(games, team_seasons, lake, SEASONS)
    assert_rows(
        performance.filter("place = 1").select("season", "team"),
        [(2024, "BOS"), (2025, "BOS")],
    )
    files_before = list_data_files(lake.root)
    with pytest.raises(QualityError):
        marts.publish_career_stats(stints.filter("player_id IS NULL"), lake)
    with pytest.raises(QualityError):
        marts.publish_team_performance(games.limit(0), team_seasons, lake, SEASONS)
    assert list_data_files(lake.root) == files_before


def test_report_refresh_validates_before_writing_and_recovers_from_failure(
    spark, lake, players, teams, monkeypatch
):
    refresh.refresh_gold(players, teams, lake, SEASONS)
    games = frame(
        spark, samples.GAME_REPORTS_SCHEMA, [make_game_report(1, "BOS", "LAL", 2, 1)]
    )
    files_before = list_data_files(lake.root)
    original_replace = marts.replace_table
    with pytest.raises(QualityError, match="team_performance_table has no rows"):
        marts.refresh_reports(lake, games.limit(0), SEASONS)
    assert list_data_files(lake.root) == files_before

    def fail_on_career_stats(df, path, *args):
        if path.endswith("player_career_stats"):
            raise ConnectionError("made-up outage")
        original_replace(df, path, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(marts, "replace_table", fail_on_career_stats)
        marts.refresh_reports(lake, games.withColumn("season", lit(2024)), SEASONS)
    marts.refresh_reports(lake, games, SEASONS)
    assert spark.table("player_career_stats").count() == 4
    sql = "SELECT season, team, wins FROM team_performance_table"
    assert_rows(
        query_gold(spark.newSession(), lake, sql), [(2025, "BOS", 1), (2025, "LAL", 0)]
    )
