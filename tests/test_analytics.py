"""Tests for report parameters and edge cases not covered by the supplied tables."""

from collections import defaultdict

import pytest

from hooplake.analytics import dashboard, players, snapshots, teams
from hooplake.plans.gold import build_player_gold, build_team_gold
from hooplake.queries import players as player_queries
from hooplake.queries.inputs import PLAYER_CTES, SEASONS
from tests import brute_force
from tests.samples import (
    PLAYER_TOTALS_SCHEMA,
    TEAM_SEASONS_SCHEMA,
    make_team_season,
    frame,
    make_stint,
)
from tests.support import assert_matches_sql, assert_rows, to_sorted_rows, run_sql


@pytest.fixture
def stints(spark):
    rows = [
        make_stint("traded", 2025, "2TM", pts="30", x3p="2", x3pa="10", g="4"),
        make_stint("traded", 2025, "BOS", pts="10", x3p="1", x3pa="1", g="1"),
        make_stint("traded", 2025, "LAL", pts="20", x3p="1", x3pa="9", g="3"),
        make_stint("level", 2024, "BOS", pts="30", x3p="1", x3pa="1", g="0"),
        make_stint("star", 2016, "MIA", pts="40", x3p="0", x3pa="0", g="2"),
    ]
    return build_player_gold(frame(spark, PLAYER_TOTALS_SCHEMA, rows), SEASONS)


def test_top_scorers_avoids_double_counting_trades_and_breaks_ties_by_lowest_id(stints):
    def get_leaderboard(**options):
        return players.top_scorers(stints, **options).select(
            "place", "player_id", "pts"
        )

    assert_rows(get_leaderboard(k=2), [(1, "star", 40.0), (2, "level", 30.0)])
    assert_rows(get_leaderboard(since=2025), [(1, "traded", 30.0)])


def test_seasons_64_years_apart_are_counted_as_distinct(spark):
    rows = [make_stint("a", season, "BOS", pts="10") for season in (1961, 2025)]
    career_df = build_player_gold(
        frame(spark, PLAYER_TOTALS_SCHEMA, rows), range(1950, 2027)
    )
    summary_df = players.player_career_stats(career_df)
    assert_rows(summary_df.select("seasons", "pts_per_season"), [(2, 10.0)])
    assert_rows(players.top_scorers(career_df, since=1950).select("seasons"), [(2,)])
    totals_df = dashboard.aggregate_by_filters(career_df).filter(
        "all_teams AND all_positions"
    )
    assert_rows(
        totals_df.select("season", "players"), [(1961, 1), (2025, 1), (None, 1)]
    )


def test_top_three_point_shooters_requires_min_attempts(stints):
    def get_leaderboard(**options):
        return players.top_three_point_shooters(stints, **options).select(
            "player_id", "x3p_percent"
        )

    assert_rows(get_leaderboard(), [("level", 1.0), ("traded", 0.2)])
    assert_rows(get_leaderboard(k=1), [("level", 1.0)])
    assert_rows(get_leaderboard(min_attempts=10), [("traded", 0.2)])


def test_compare_players_filters_stints_before_aggregating(stints):
    def get_points_per_game(**filters):
        return players.compare_players(stints, **filters).select(
            "player_id", "pts_per_game"
        )

    assert_rows(
        get_points_per_game(), [("traded", 7.5), ("level", None), ("star", 20.0)]
    )
    assert_rows(
        get_points_per_game(player_ids=["traded", "star"], teams=["BOS"]),
        [("traded", 10.0)],
    )
    assert_rows(get_points_per_game(seasons=[2016]), [("star", 20.0)])


def test_scoring_trend_uses_same_latest_seasons_for_all_teams(spark):
    rows = [
        make_team_season("SEA", 2016),
        make_team_season("BOS", 2016),
        make_team_season("BOS", 2020),
        make_team_season(None, 2026),
    ]
    trend_df = teams.team_scoring_trend(
        build_team_gold(frame(spark, TEAM_SEASONS_SCHEMA, rows), SEASONS), last_n=2
    )
    assert_rows(trend_df.select("abbreviation", "season"), [("BOS", 2020)])


def test_stint_history_supports_point_in_time_queries(spark):
    points_by_month = {"2025-09": "5", "2025-10": "5.0", "2026-01": "5", "2026-02": "6"}
    rows = [
        make_stint("a", 2025, "BOS", pts=pts, ingest_date=month)
        for month, pts in points_by_month.items()
    ]
    rows.append(make_stint(None, 2025, "BOS", ingest_date="2025-12"))
    history_df = snapshots.stint_history(frame(spark, PLAYER_TOTALS_SCHEMA, rows))
    expected_versions = [
        ("2025-09", "2025-12", 5.0),
        ("2026-01", "2026-02", 5.0),
        ("2026-02", None, 6.0),
    ]
    assert_rows(history_df.select("valid_from", "valid_to", "pts"), expected_versions)
    for month, expected in {
        "2025-10": [(5.0,)],
        "2025-12": [],
        "2026-02": [(6.0,)],
    }.items():
        assert_rows(snapshots.as_of(history_df, month).select("pts"), expected)


def test_initial_snapshot_marks_all_keys_added_and_empty_input_returns_no_rows(spark):
    snapshot_df = frame(
        spark, PLAYER_TOTALS_SCHEMA, [make_stint("a", 2025, "BOS", pts="1")]
    )
    assert_rows(
        snapshots.latest_changes(snapshot_df), [("a", 2025, "BOS", "added", None, 1.0)]
    )
    assert_rows(snapshots.latest_changes(snapshot_df.limit(0)), [])
    assert_rows(snapshots.stint_history(snapshot_df.limit(0)), [])


@pytest.mark.parametrize(
    ("column", "value"), [("player_id", "hot"), ("team", "LAL"), ("team", "2TM")]
)
def test_player_lookup_filters_by_player_or_team(spark, hostile_dir, column, value):
    result_df = player_queries.player_lookup(spark, hostile_dir, **{column: value})
    columns = ", ".join(result_df.columns)
    sql = f"WITH {PLAYER_CTES} SELECT {columns} FROM stints WHERE {column} = '{value}'"
    assert_matches_sql(result_df, hostile_dir, sql)


def test_teammate_networks_match_reference_connected_components(spark, any_dir):
    sql = f"WITH {PLAYER_CTES} SELECT player_id, lg, season, team FROM known_stints"
    edges, leagues_by_player = [], defaultdict(set)
    for player, lg, season, team in to_sorted_rows(run_sql(any_dir, sql)):
        edges.append((player, player if lg is None else (lg, season, team)))
        leagues_by_player[player] |= {lg} - {None}
    expected = []
    for component in brute_force.connected_components(edges):
        members = [node for node in component if isinstance(node, str)]
        network = (
            min(members),
            len(members),
            len(set().union(*map(leagues_by_player.get, members))),
        )
        expected += [(member, *network) for member in members]
    assert_rows(player_queries.teammate_networks(spark, any_dir), expected)
