"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from hooplake.plans import bronze
from hooplake.queries import gold, ingest, inputs, players, steps, teams
from hooplake.session import temporary_settings
from tests.support import executed_plan, final_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_shuffles(df):
    return len(re.findall(r"(?<!Reused)(?<!Broadcast)Exchange ", executed_plan(df)))


def test_silver_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = executed_plan(players.top_scorers(spark, data_dir))
    pushed_filters = re.search(r"PushedFilters: \[(.*)\], ReadSchema", plan)[1]
    for predicate in (
        "EqualTo(ingest_date,2026-02)",
        "GreaterThanOrEqual(season,2016)",
        "In(team",
    ):
        assert predicate in pushed_filters
    scanned_columns = set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    )
    assert scanned_columns == {
        "player_id",
        "season",
        "team",
        "player",
        "pts",
        "ingest_date",
    }


def test_player_lookup_filter_is_pushed_down_to_both_scans(spark, data_dir):
    plan = executed_plan(players.player_lookup(spark, data_dir, "a"))
    pushed_filters = re.findall("PushedFilters: .*", plan)
    assert len(pushed_filters) == 2 and all(
        "EqualTo(player_id,a)" in filters for filters in pushed_filters
    )


@pytest.mark.parametrize(
    ("job", "kinds"),
    [
        (ingest.player_bronze_to_silver, 1),
        (ingest.team_bronze_to_silver, 2),
        (ingest.game_bronze_to_silver, 1),
    ],
)
def test_raw_text_is_scanned_and_shuffled_once(
    spark, hostile_dir, write_plans, job, kinds
):
    job(spark, hostile_dir)
    [parse_plan] = [plan for plan in write_plans if "bronze_files.parquet" in plan]
    assert parse_plan.count("FileScan") == parse_plan.count("Exchange") == kinds


def test_bronze_ingest_and_read_do_not_shuffle_file_contents(
    spark, hostile_dir, lake, write_plans
):
    with temporary_settings(spark, NO_BROADCAST_CONF):
        bronze.land_archives(inputs.table(spark, hostile_dir, "source_archives"), lake)
        assert "Exchange" not in write_plans[-1]
        assert (
            not bronze.list_bronze_versions(spark, lake)
            .filter("NOT is_current")
            .isEmpty()
        )
        assert count_shuffles(bronze.read_bronze(spark, lake)) == 0


def test_gold_partition_read_scans_only_requested_partition(spark, hostile_dir):
    input_files = gold.gold_partition_read(spark, hostile_dir).inputFiles()
    assert input_files and all("/season=2016/team=BOS/" in file for file in input_files)


def test_leaderboards_apply_limit_before_shuffle(spark, data_dir):
    assert "TakeOrderedAndProject" in executed_plan(
        players.top_scorers(spark, data_dir)
    )
    assert re.search(
        "WindowGroupLimit.*Partial",
        executed_plan(players.season_team_leaders(spark, data_dir)),
    )


def test_queries_have_expected_shuffle_counts(spark, data_dir):
    expected_shuffles = {
        steps.team_gold: 0,
        players.top_scorers: 1,
        players.shooting_percentages: 1,
        players.player_season_progression: 2,
        teams.win_loss_streaks: 2,
        teams.team_rolling_form: 2,
        teams.head_to_head: 2,
    }
    with temporary_settings(spark, NO_BROADCAST_CONF):
        assert {
            query: count_shuffles(query(spark, data_dir)) for query in expected_shuffles
        } == expected_shuffles


def test_unbounded_inputs_are_not_forced_to_broadcast(spark, hostile_dir):
    with temporary_settings(spark, NO_BROADCAST_CONF):
        for query in (
            steps.player_gold,
            players.player_percentile_ranks,
            players.teammate_networks,
        ):
            assert "Broadcast" not in final_plan(query(spark, hostile_dir))


def test_cast_codegen_stays_below_jit_method_size_limit(spark, data_dir, capsys):
    for query in (steps.cast_player_columns, steps.cast_team_columns):
        query(spark, data_dir).explain("codegen")
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert 0 < max(map(int, method_sizes)) < 8_000
