"""Tests for skew handling: splitting hot keys must give the same results as not splitting them."""

import random
import statistics

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, cume_dist, lit, spark_partition_id

from hooplake.analytics import games
from hooplake.operators import (
    components,
    distribution,
    joins,
    neighbours,
    sequences,
    trades,
)
from hooplake.plans import gold
from hooplake.queries import ingest, inputs
from hooplake.schemas import PLAYERS
from hooplake.session import temporary_settings
from hooplake.sources import raw_files
from hooplake.sources.writers import overwrite_partitions
from tests import brute_force
from tests.samples import GAME_REPORTS_SCHEMA, frame, random_reports, make_game_report
from tests.support import assert_matches_sql, assert_rows, list_data_files, final_plan

# Scale down the AQE thresholds so kilobytes of test data are handled like gigabytes.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_streaks_group_consecutive_outcomes_and_skip_undecided_games(spark):
    outcomes = [True, True, False, True, None, True, True]
    df = spark.createDataFrame(
        [("a", *game) for game in enumerate(outcomes)], "k STRING, n INT, won BOOLEAN"
    )
    expected = [
        ("a", 1, True, 0, 1, 2),
        ("a", 2, False, 2, 2, 1),
        ("a", 3, True, 3, 6, 3),
    ]
    for size in (100, 2, 1):
        split_config = sequences.SplitConfig(above=size, block_rows=size)
        assert_rows(
            sequences.win_loss_streaks(df, ["k"], ["n"], splitting=split_config),
            expected,
        )


@pytest.mark.parametrize("block_rows", [3, 40])
@pytest.mark.parametrize("analysis", [games.club_streaks, games.rolling_form])
def test_splitting_hot_team_into_blocks_preserves_results(spark, analysis, block_rows):
    hot_team_wins = [
        make_game_report(n, "hot", "B", 90, 80, day=0) for n in range(1_000, 1_200)
    ]
    reports = frame(spark, GAME_REPORTS_SCHEMA, random_reports(4, 400) + hot_team_wins)
    actual = analysis(
        reports, splitting=sequences.SplitConfig(above=100, block_rows=block_rows)
    )
    assert sequences.BLOCK in final_plan(actual)
    assert_rows(actual, analysis(reports))


def test_only_hot_teams_use_distributed_sort_regardless_of_league_size(
    spark, monkeypatch
):
    sorted_row_counts = []
    original_split = sequences.cut_into_blocks

    def count_and_split(df, *args):
        sorted_row_counts.append(df.count())
        return original_split(df, *args)

    monkeypatch.setattr(sequences, "cut_into_blocks", count_and_split)
    rows = [make_game_report(n, f"H{n}", f"A{n}", 2, 1) for n in range(300)]
    rows += [make_game_report(n, "H0", "A0", 2, 1, lg=None) for n in range(300, 600)]
    hot_rows = [make_game_report(n, "hot", f"A{n}", 2, 1) for n in range(600, 750)]
    split_config = sequences.SplitConfig(above=100, block_rows=40)
    assert (
        games.club_streaks(
            frame(spark, GAME_REPORTS_SCHEMA, rows), split_config
        ).count()
        == 600
    )
    assert sorted_row_counts == []
    assert (
        games.club_streaks(
            frame(spark, GAME_REPORTS_SCHEMA, rows + hot_rows), split_config
        ).count()
        == 751
    )
    assert sorted_row_counts == [150]


def test_blocks_are_full_and_contiguous_within_single_key(spark):
    df = spark.range(1_000).withColumn("key", lit("hot")).repartition(5)
    blocks = sequences.cut_into_blocks(df, ["key", "id"], 64)
    assert_rows(
        blocks.select("id", sequences.BLOCK), [(n, n // 64) for n in range(1_000)]
    )


def test_percentiles_and_medians_are_exact(spark):
    rng = random.Random(5)
    values = (
        [0.0] * 300
        + [-0.0, 1e300, -1e300, 5e-324]
        + [rng.gauss(0, 0.01) for _ in range(600)]
    )
    rows = [(rng.choice(["a", "b", None]), value) for value in values] + [("one", 2.0)]
    rows += [("two", 1.0), ("two", 2.0)]
    df = spark.createDataFrame(rows, "k STRING, v DOUBLE")
    expected = df.withColumn(
        "p", cume_dist().over(Window.partitionBy("k").orderBy("v"))
    )
    actual = distribution.with_percentiles(df, ["k"], {"p": "v"})
    assert_rows(
        actual.select("k", "p", "v"), expected.select("k", "p", "v"), tolerance=0
    )
    medians = [
        (key, statistics.median(v for k, v in rows if k == key)) for key in dict(rows)
    ]
    assert_rows(distribution.exact_median(df, ["k"], "v", "m"), medians, tolerance=0)


def test_distributed_connected_components_handle_chains_stars_and_isolated_nodes(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_IN_MEMORY", 50)
    edges = [(f"c{n:04}", f"c{n + 1:04}") for n in range(600)]
    edges += [("hub", f"s{n}") for n in range(600)] + [("alone", "alone"), ("", "é")]
    edges_df = spark.createDataFrame(edges * 2, "a STRING, b STRING")
    with temporary_settings(
        spark,
        SMALL_CLUSTER_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"},
    ):
        actual = (
            components.connected_components(edges_df)
            .groupBy("component")
            .agg(collect_list("node"))
        )
        nodes_by_component = dict(actual.collect())
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, brute_force.connected_components(edges))
    )
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )


@pytest.mark.parametrize("cell_rows", [4, 300])
def test_nearest_neighbours_are_exact_with_ties_outliers_and_duplicates(
    spark, cell_rows
):
    rng = np.random.default_rng(6)
    grid = rng.integers(0, 3, (200, 3))
    duplicates = np.full((500, 3), 0.5)
    points = np.vstack([rng.normal(size=(800, 3)), grid, duplicates, [[1e6, 0, 0]]])
    df = spark.createDataFrame(
        [(str(n), point) for n, point in enumerate(points.tolist())],
        "id STRING, vector ARRAY<DOUBLE>",
    )
    actual = neighbours.nearest_neighbours(df, 5, cell_rows).toPandas()
    actual = actual.astype({"id": int, "neighbour": int}).sort_values(["id", "place"])
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    assert np.allclose(actual.distance, np.sort(distances)[:, :5].ravel())
    assert np.allclose(actual.distance, distances[actual.id, actual.neighbour])
    assert not actual.duplicated(["id", "neighbour"]).any()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (ingest.bronze_csv_check, ingest.BRONZE_CSV_CHECK_SQL),
        (ingest.player_bronze_to_silver, ingest.PLAYER_BRONZE_TO_SILVER_SQL),
        (ingest.game_bronze_to_silver, ingest.GAME_BRONZE_TO_SILVER_SQL),
    ],
    ids=["check", "players", "games"],
)
def test_chunked_parsing_matches_whole_file_parsing(
    spark, hostile_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(raw_files, "PIECE_LINES", 7)
    assert_matches_sql(query(spark, hostile_dir), hostile_dir, sql)


def test_large_file_is_parsed_by_multiple_tasks(spark):
    file_df = spark.createDataFrame([("a,b\n" + "1,2\n" * 50_000,)], "body STRING")
    with temporary_settings(spark, SMALL_CLUSTER_CONF):
        partition_counts = (
            raw_files.parse_csv_files(file_df, ["b"])
            .groupBy(spark_partition_id())
            .count()
        )
        sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == 50_000 and max(sizes) < 15_000


def test_trade_join_splits_skewed_partition(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS player_id",
        "int(2020 + id % 3) AS season",
        "if(id % 10 = 0, '2TM', 'BOS') AS team",
        "md5(string(id)) AS notes",
    )
    flagged = trades.flag_changed_team(
        trades.filter_stint_rows(df), trades.filter_combined_rows(df)
    )
    with temporary_settings(spark, SMALL_CLUSTER_CONF):
        assert "skew=true" in final_plan(flagged)
        assert_rows(flagged.groupBy("changed_team").count(), [(1, 18_000), (0, 36_000)])


def create_skewed_snapshot(spark):
    """Build a single-team snapshot where two player IDs and null each have 25% of the rows."""
    player_id_expr = "CASE id % 4 WHEN 0 THEN 'traded' WHEN 1 THEN 'loyal' WHEN 2 THEN string(id DIV 8) END"
    return spark.range(16_000, numPartitions=16).selectExpr(
        f"{player_id_expr} AS player_id",
        "2025 AS season",
        "if(id IN (0, 2, 3), '2TM', 'BOS') AS team",
        *[f"'1' AS {name}" for name in PLAYERS.schema.names if name not in PLAYERS.key],
    )


def test_gold_salts_hot_keys_with_exact_duplicate_rows(spark, lake, monkeypatch):
    monkeypatch.setattr(joins, "HOT_ROWS", 1_000)
    silver = create_skewed_snapshot(spark)
    hot_keys = joins.estimate_hot_keys(silver, "player_id", 16_000)
    seasons = range(2025, 2026)
    assert set(hot_keys) == {"traded", "loyal", None}

    with temporary_settings(
        spark, SMALL_CLUSTER_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        stints = gold.build_player_gold(silver, seasons, hot_players=hot_keys)
        by_task_and_player = stints.withColumn("task", spark_partition_id()).groupBy(
            "task", "player_id"
        )
        assert by_task_and_player.count().agg(F.max("count")).first()[0] <= 2_000
        gold.publish_gold(silver, PLAYERS, lake.gold(PLAYERS.name), seasons)
    flag_counts = (
        spark.read.parquet(lake.gold(PLAYERS.name)).groupBy("changed_team").count()
    )
    assert_rows(flag_counts, [(1, 4_000), (0, 11_997)])


def test_large_gold_write_flags_trades_and_balances_files_in_one_shuffle(
    spark, lake, monkeypatch, write_plans
):
    monkeypatch.setattr(joins, "HOT_ROWS", 1_000)
    monkeypatch.setattr(joins, "FILE_ROWS", 2_000)
    monkeypatch.setattr(gold, "SMALL_WRITE_ROWS", 0)
    path = lake.gold(PLAYERS.name)
    with temporary_settings(spark, SMALL_CLUSTER_CONF):
        gold.publish_gold(
            create_skewed_snapshot(spark), PLAYERS, path, range(2025, 2026)
        )
    flag_counts = spark.read.parquet(path).groupBy("changed_team").count()
    assert_rows(flag_counts, [(1, 4_000), (0, 11_997)])
    rows_per_file = [pq.read_metadata(file).num_rows for file in list_data_files(path)]
    assert len(rows_per_file) == 8 and max(rows_per_file) < 2_200
    # The plan lists the branch with the full-width rows first, from the write down to the source.
    main_branch, source, _ = write_plans[-1].partition("Range (")
    assert source and main_branch.count("Exchange") == 1


def test_snapshot_profile_is_small_and_balances_skewed_writes(spark, lake, monkeypatch):
    monkeypatch.setattr(joins, "HOT_ROWS", 1_000)
    monkeypatch.setattr(joins, "FILE_ROWS", 2_000)
    monkeypatch.setattr(gold, "SMALL_WRITE_ROWS", 0)
    silver = create_skewed_snapshot(spark)
    seasons = range(2025, 2026)
    path = lake.gold(PLAYERS.name)
    profile = gold.profile_player_snapshot(silver, seasons)
    assert profile.count() < 1_000
    assert gold.require_publishable(silver, PLAYERS, seasons, profile) == 15_997
    with temporary_settings(spark, SMALL_CLUSTER_CONF):
        gold.write_gold(silver, PLAYERS, path, seasons, 15_997, profile)
    assert_rows(
        spark.read.parquet(path).groupBy("changed_team").count(),
        [(1, 4_000), (0, 11_997)],
    )
    rows_per_file = [pq.read_metadata(file).num_rows for file in list_data_files(path)]
    assert len(rows_per_file) == 8 and max(rows_per_file) < 2_200


@pytest.mark.parametrize("hot_players", [(), (None, "hot")])
def test_partitioned_gold_matches_unpartitioned_gold(
    spark, any_dir, monkeypatch, hot_players
):
    monkeypatch.setattr(joins, "FILE_ROWS", 25)
    silver = inputs.read_latest_snapshot(spark, any_dir, "player_totals").withColumn(
        "a.b", lit("extra")
    )
    for seasons in (range(2025, 2027), range(1900, 1901)):
        actual = gold.build_partitioned_player_gold(silver, seasons, hot_players)
        expected = gold.build_player_gold(silver, seasons)
        assert actual.dtypes == expected.dtypes
        assert_rows(actual, expected)


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "id", "if(id < 5, 'LAL', 'BOS') AS team"
    )
    with temporary_settings(spark, SMALL_CLUSTER_CONF):
        overwrite_partitions(df, str(tmp_path), ["team"])
    assert len(list(tmp_path.glob("team=BOS/*.parquet"))) >= 4
    assert len(list(tmp_path.glob("team=LAL/*.parquet"))) == 1
