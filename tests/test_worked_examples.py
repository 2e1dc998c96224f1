"""Test reports on small synthetic datasets against hand-calculated results.

Each dataset includes the nulls, ties and duplicates that the report explicitly handles.
"""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hooplake.operators.quality import QualityError
from hooplake.queries import named_queries
from tests import samples
from tests.samples import make_team_season, make_game_report, make_stint, utc
from tests.support import assert_rows


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, players=(), teams=(), games=(), objects=(), drop_columns=()):
        tables = {
            "player_totals": (samples.PLAYER_TOTALS_SCHEMA, players),
            "team_seasons": (samples.TEAM_SEASONS_SCHEMA, teams),
            "game_reports": (samples.GAME_REPORTS_SCHEMA, games),
            "lake_objects": (samples.LAKE_OBJECTS_SCHEMA, objects),
        }
        for table, (schema, rows) in tables.items():
            write_schema = pa.schema(
                field for field in schema if field.name not in drop_columns
            )
            pq.write_table(
                pa.Table.from_pylist(list(rows), write_schema),
                tmp_path / f"{table}.parquet",
            )
        return named_queries()[name](spark, str(tmp_path))

    return run_query


def test_trade_totals_reconciliation(run):
    stints = {
        "ok": [
            ("2TM", "30"),
            ("2TM", "9"),
            ("BOS", "10"),
            ("BOS", "10"),
            ("SEA", "10.0005"),
        ],
        "short": [("3TM", "5"), ("2TM", "5"), ("BOS", "2"), ("LAL", "3"), (None, "9")],
        "alone": [("2TM", "5")],
        "unmarked": [("5TM", "1"), ("BOS", "NA")],
        "unknown": [("2TM", "NA"), ("BOS", "1"), ("LAL", "1")],
        "off": [("2TM", "3"), ("BOS", "1"), ("LAL", "1")],
        "loyal": [("BOS", "1"), ("BOS", "1")],
        None: [("2TM", "1")],
    }
    rows = [
        make_stint(player_id, 2025, team, pts=pts)
        for player_id in stints
        for team, pts in stints[player_id]
    ]
    expected = [
        ("ok", 2025, 2, 2, 30.0, 30.0005, "ok"),
        ("short", 2025, 3, 2, 5.0, 5.0, "team_count_differs"),
        ("alone", 2025, 2, 0, 5.0, None, "team_count_differs"),
        ("unmarked", 2025, None, 2, None, 1.0, "no_combined_row"),
        ("unknown", 2025, 2, 2, None, 2.0, "points_unknown"),
        ("off", 2025, 2, 2, 3.0, 2.0, "points_differ"),
    ]
    assert_rows(run("trade_totals_reconciliation", rows), expected)


def test_team_points_reconciliation(run):
    players = [make_stint("a", 2025, "BOS", pts="30")] * 2 + [
        make_stint(None, 2025, "BOS", pts="15")
    ]
    players += [
        make_stint("b", 2025, "LAL", pts="NA"),
        make_stint("c", 2025, "MIA", pts="4"),
    ]
    players += [make_stint("d", 2025, "BOS", pts="99", lg=None)]
    teams = [
        make_team_season("BOS", 2025, pts_per_game=pts, g="10")
        for pts in ("10", "10", "9")
    ]
    teams += [
        make_team_season("MIA", 2025, pts_per_game="80", g="0"),
        make_team_season("DEN", 2025),
        make_team_season(None, 2025),
    ]
    expected = [
        ("L", 2025, "BOS", 3, 3, 75.0, 100.0, 0.75),
        ("L", 2025, "LAL", 1, 0, None, None, None),
        ("L", 2025, "MIA", 1, 1, 4.0, 0.0, None),
        ("L", 2025, "DEN", 0, 1, None, None, None),
    ]
    assert_rows(run("team_points_reconciliation", players, teams), expected)


def test_team_record_reconciliation(run):
    games = [
        make_game_report(1, "A", "B", 1, 2),
        *[make_game_report(1, "A", "B", 3, 2, revision=2)] * 2,
    ]
    games += [make_game_report(2, "C", "D", 2, 1), make_game_report(3, "E", "A", 0, 0)]
    records = [
        ("A", "1", "0"),
        ("A", "0", "0"),
        ("B", "1", "0"),
        ("C", "1", "NA"),
        ("E", "0", "0"),
    ]
    teams = [
        make_team_season(code, 2025, w=wins, l=losses) for code, wins, losses in records
    ]
    expected = [
        ("L", 2025, "B", 1, 0, 0, 1, "record_differs"),
        ("L", 2025, "C", 1, None, 1, 0, "record_unknown"),
        ("L", 2025, "D", None, None, 0, 1, "no_team_row"),
        ("L", 2025, "E", 0, 0, 0, 0, "no_games"),
    ]
    assert_rows(run("team_record_reconciliation", teams=teams, games=games), expected)


def test_dashboard_filter_totals(run):
    rows = [
        make_stint("a", 2025, "BOS", pos="C", pts="5", x3p="1", x3pa="2", fga="8")
    ] * 2
    rows += [make_stint(None, 2025, "BOS", x3p="7", x3pa="NA", fga="3")]
    result_df = run("dashboard_filter_totals", rows)
    position_totals = [
        (False, "C", 2, 1, 10.0, 0.5, 0.25),
        (False, None, 1, 0, None, None, None),
        (True, None, 3, 1, 10.0, 0.5, 0.25),
    ]
    expected = [
        (season is None, team is None, all_positions, season, team, *totals)
        for season in (2025, None)
        for team in ("BOS", None)
        for all_positions, *totals in position_totals
    ]
    assert_rows(result_df, expected)


def test_roster_continuity(run):
    rows = [
        make_stint("stays", season, "BOS", mp="10")
        for season in (2015, 2016, 2017, 2017)
    ]
    rows += [
        make_stint("pauses", 2016, "BOS", mp="10"),
        make_stint("pauses", 2018, "BOS", mp="NA"),
    ]
    rows += [
        make_stint("moves", 2016, "BOS", mp="5", lg="M"),
        make_stint("moves", 2017, "BOS", mp="60"),
    ]
    rows += [make_stint(None, 2017, "BOS", mp="500")]
    expected = [
        ("L", "BOS", 2016, 2, 0, 0.0),
        ("M", "BOS", 2016, 1, 0, 0.0),
        ("L", "BOS", 2017, 2, 1, 0.25),
        ("L", "BOS", 2018, 1, 0, None),
    ]
    assert_rows(run("roster_continuity", rows), expected)


def test_trade_team_pairs(run):
    teams_by_player = {"a": "3TM MIA BOS LAL LAL", "b": "2TM BOS LAL"}
    teams_by_player |= {"c": "5TM BOS DEN", None: "2TM BOS DEN"}
    rows = [
        make_stint(player_id, 2025, team)
        for player_id, teams in teams_by_player.items()
        for team in teams.split()
    ]
    expected = [
        (2025, "BOS", "LAL", 2),
        (2025, "BOS", "MIA", 1),
        (2025, "LAL", "MIA", 1),
    ]
    assert_rows(run("trade_team_pairs", rows), expected)


def test_team_ratings(run):
    rows = [
        make_team_season("A", 2024, w="3", l="2", g="5", o_rtg="100", d_rtg="90")
    ] * 2
    rows += [
        make_team_season("A", 2025, w="9", l="NA", g="30", o_rtg="120"),
        make_team_season(None, 2025, w="1", l="1"),
    ]
    rows += [make_team_season("B", 2025, w="0", l="0", g="0", o_rtg="99", d_rtg="99")]
    expected = [
        ("L", "A", 2, 6, 4, 0.6, 115.0, 90.0, 25.0),
        ("L", "B", 1, 0, 0, *[None] * 4),
    ]
    assert_rows(run("team_ratings", teams=rows), expected)


def test_player_season_averages(run):
    rows = [make_stint("a", 2025, "BOS", g="2", pts="10", trb="6")] * 2
    rows += [
        make_stint("a", 2025, "LAL", g="6.9", pts="30", lg="M"),
        make_stint("a", 2025, "2TM", g="10"),
    ]
    rows += [
        make_stint("b", 2025, "BOS", g="0", pts="3"),
        make_stint(None, 2025, "BOS", g="1"),
    ]
    expected = [
        ("a", 2025, 3, 10, 5.0, 3.0, *[None] * 5),
        ("b", 2025, 1, 0, *[None] * 7),
    ]
    assert_rows(run("player_season_averages", rows), expected)


def test_winning_season_streaks(run):
    records = [(2016, 2, 1), (2017, 9, "NA"), (2019, 5, 0), (2019, 0, 4)]
    records += [(2020, 3, 3), (2021, 0, 1)]
    rows = [
        make_team_season("A", season, w=str(wins), l=str(losses))
        for season, wins, losses in records
    ]
    expected = [("L", "A", 2016, 2019, True, 2), ("L", "A", 2020, 2021, False, 2)]
    assert_rows(run("winning_season_streaks", teams=rows), expected)


def test_head_to_head(run):
    games = [make_game_report(1, "a", "B", 90, 80, day=5)] * 2 + [
        make_game_report(2, "B", "a", 81, 80, day=5)
    ]
    games += [
        make_game_report(3, "B", "a", 83, 80, day=0, season=2024),
        make_game_report(4, "B", "a", 9, 1, day=9),
    ]
    games += [
        make_game_report(4, "B", "a", None, None, revision=2),
        make_game_report(5, "B", "B", 2, 1),
    ]
    expected = [("L", "B", "a", 3, 2, 1, -2.0, date(2025, 1, 6), "B")]
    assert_rows(run("head_to_head", games=games), expected)


def test_recover_player_ids(run):
    known_players = [("e", "ÉA"), ("e", "Éa"), ("a1", "Al"), ("a2", "AL"), ("n", None)]
    rows = [
        make_stint(player_id, 2020, "LAL", player=name)
        for player_id, name in known_players
    ]
    rows += [
        make_stint(None, 2025, "BOS", player=name)
        for name in ("éa", "éa", "Ea", "al", None)
    ]
    rows += [make_stint(None, 2025, "BOS", player="éa", lg="M")]
    expected = [("L", "éa", 1, "e")] * 2 + [("L", "Ea", 0, None), ("L", "al", 2, None)]
    expected += [("L", None, 0, None), ("M", "éa", 0, None)]
    assert_rows(run("recover_player_ids", rows).drop("season", "team"), expected)


def test_stat_rule_violations(run):
    rows = [
        make_stint(
            "a", 2025, "2TM", fg="3.0005", x2p="2", x3p="1", ft="0", pts="8", mp="-1"
        )
    ] * 2
    rows += [
        make_stint(
            None, None, None, fg="5", fga="5", x2p="1", x3p="1", g="2", gs="3", mp="NA"
        )
    ]
    expected = [
        ("fg_sum", 3, 1, 0),
        ("fga_sum", 0, 0, 3),
        ("pts_sum", 2, 2, 1),
        ("trb_sum", 0, 0, 3),
        ("fg_within_attempts", 1, 0, 2),
        ("x3p_within_attempts", 0, 0, 3),
        ("starts_within_games", 1, 1, 2),
        ("minutes_not_negative", 2, 2, 1),
    ]
    assert_rows(run("stat_rule_violations", rows).drop("ingest_date"), expected)


def test_season_row_gate(run):
    seasons = range(2016, 2027)
    players = [make_stint(None, 2025, "BOS")] * 2 + [
        make_stint("a", 2024, "2TM"),
        make_stint("a", None, "BOS"),
    ]
    result_df = run(
        "season_row_gate",
        players,
        [make_team_season(None, season) for season in seasons],
    )
    expected = [
        ("playerdata", year, 2 * (year == 2025), year == 2025, False)
        for year in seasons
    ]
    expected += [("teamdata", year, 1, True, True) for year in seasons]
    assert_rows(result_df.drop("ingest_date"), expected)


def test_silver_schema_check(run):
    values = [None, " ", " NA ", "82.7", "82.7", "1e2", "1,204"]
    players = [make_stint("a", 2025, "BOS", g=value, pts=value) for value in values]
    teams = [make_team_season("A", 2025, playoffs=value) for value in (" Y", "tbd")]
    result_df = run("silver_schema_check", players, teams)
    expected = [
        ("playerdata", "2026-02", "g", "int", 3, 2, 2),
        ("playerdata", "2026-02", "pts", "double", 3, 3, 1),
        ("teamdata", "2026-02", "playoffs", "boolean", 0, 1, 1),
    ]
    assert_rows([row for row in result_df.collect() if row.readable], expected)


@pytest.mark.parametrize(
    "name",
    [
        "silver_schema_check",
        "player_gold_season",
        "player_gold_backfill",
        "team_gold_season",
        "team_gold_backfill",
    ],
)
def test_missing_league_column_raises_quality_error(run, name):
    with pytest.raises(QualityError, match="missing columns: lg"):
        run(
            name,
            [make_stint("a", 2025, "BOS")],
            [make_team_season("BOS", 2025)],
            drop_columns=["lg"],
        )


def test_repeated_key_report(run):
    rows = [
        make_stint("a", 2025, "BOS", pts=pts) for pts in ("5", "5", "5.0", "7", "NA")
    ]
    rows += [make_stint("b", 2025, "BOS")] * 2 + [make_stint(None, 2025, "BOS")] * 2
    rows += [
        make_stint("a", 2025, "LAL"),
        make_stint("a", 2025, "BOS", ingest_date="2026-01"),
    ]
    result_df = run("repeated_key_report", rows).drop("ingest_date", "season", "team")
    assert_rows(result_df, [("a", 5, 4, 5.0, 7.0), ("b", 2, 1, None, None)])


def test_team_code_counts(run):
    rows = [
        make_stint("a", 2020, "BOS"),
        make_stint("a", 216, "BOS"),
        make_stint(None, None, "BOS"),
    ]
    rows += [make_stint(None, None, team) for team in (None, "", "bos", "2TM")]
    categories = [
        (None, "missing"),
        ("", "unknown"),
        ("bos", "unknown"),
        ("2TM", "combined"),
    ]
    expected = [
        ("BOS", "current", 3, 1, 216, 2020),
        *[(*category, 1, 0, None, None) for category in categories],
    ]
    assert_rows(run("team_code_census", rows).drop("ingest_date"), expected)


def test_playoff_team_profile(run):
    team_stats = [
        ("TRUE", "1", "100"),
        ("y", "2", "NA"),
        ("1", "2", "110"),
        ("t", "9", None),
    ]
    team_stats += [("tbd", "1", None), (None, "4", None)]
    rows = [
        make_team_season("A", 2025, playoffs=playoffs, n_rtg=n_rtg, o_rtg=o_rtg)
        for playoffs, n_rtg, o_rtg in team_stats
    ]
    result_df = run(
        "playoff_team_profile",
        teams=[*rows, make_team_season(None, 2025, playoffs="no")],
    )
    expected = [(True, 4, 105.0, 2.0), (None, 2, None, 2.5)]
    assert_rows(
        result_df.select("playoffs", "team_rows", "o_rtg", "median_n_rtg"), expected
    )


def test_player_season_progression(run):
    seasons = [(2018, "10", "2"), (2019, "9", "0"), (2020, "5", "1"), (2020, "5", "1")]
    seasons += [(2020, "NA", "9"), (2021, "8", "1")]
    rows = [
        make_stint("a", season, "BOS", pts=pts, g=games)
        for season, pts, games in seasons
    ]
    expected = [
        ("a", 2018, 10.0, 5.0, None, None, 10.0, True),
        ("a", 2020, 10.0, 5.0, 2018, 0.0, 20.0, False),
        ("a", 2021, 8.0, 8.0, 2020, 3.0, 28.0, True),
    ]
    assert_rows(run("player_season_progression", rows), expected)


def test_season_team_leaders(run):
    points = [("a", "4"), ("B", "2"), ("B", "2"), ("c", "NA"), (None, "99")]
    rows = [make_stint(player_id, 2025, "BOS", pts=pts) for player_id, pts in points]
    rows += [make_stint("a", 2025, "LAL", pts="1")]
    expected = [("BOS", 1, "B", 4.0), ("BOS", 2, "a", 4.0), ("LAL", 1, "a", 1.0)]
    assert_rows(run("season_team_leaders", rows).drop("season", "stat"), expected)


def test_traded_player_team_counts(run):
    rows = [make_stint(None, None, "3TM", g="7.9", pts="x")] * 2 + [
        make_stint("a", 2025, "5TM")
    ]
    assert_rows(
        run("traded_player_team_counts", rows),
        [(None, None, None, "3TM", 3, 7, None)] * 2,
    )


def test_shooting_percentages(run):
    shots = [(2024, "1", "1", "1"), (2024, "1", "9", None), (2025, "2", "0", "0")]
    rows = [
        make_stint("a", year, "BOS", fg=fg, fga=fga, x3p=x3p)
        for year, fg, fga, x3p in shots
    ]
    result_df = run("shooting_percentages", rows).select(
        "season", "fg_percent", "e_fg_percent"
    )
    assert_rows(result_df, [(2024, 0.2, 1.5), (2025, None, None), (None, 0.4, 3.5)])


def test_team_rolling_form(run):
    games = [
        make_game_report(n, "A", "B", 10 * n, 25, day=0, possessions=50 * (n == 6))
        for n in range(1, 7)
    ]
    result_df = run("team_rolling_form", games=games * 2).filter(
        "team = 'A' AND game_id IN (2, 6)"
    )
    expected = [(2, 0, 15.0, None), (5, 4, 40.0, 70.0)]
    assert_rows(result_df.select("games", "wins", "pts_per_game", "net_rtg"), expected)


def test_impute_missing_stats(run):
    ages = [(None, "20"), (None, "20"), (None, "26"), (None, "old"), ("C", None)]
    rows = [make_stint("a", 2025, "BOS", pos=pos, age=age) for pos, age in ages]
    result_df = run(
        "impute_missing_stats", [*rows, make_stint(None, 2025, "BOS", age="90")]
    )
    expected = [(20.0, False, 0)] * 2 + [
        (26.0, False, 0),
        (22.0, True, 0),
        (None, False, 0),
    ]
    assert_rows(result_df.select("age", "age_imputed", "gs"), expected)


def test_pace_adjusted_player_stats(run):
    team_stats = {
        "fga_per_game": "79",
        "fta_per_game": "25",
        "tov_per_game": "10",
        "mp_per_game": "250",
    }
    paces = [("BOS", "90"), ("BOS", "110"), ("BOS", "0"), ("LAL", "50"), ("MIA", "NA")]
    teams = [
        make_team_season(code, 2025, pace=pace, **team_stats) for code, pace in paces
    ]
    player_stats = {
        "mp": "100",
        "pts": "30",
        "trb": "15",
        "ast": "3",
        "fga": "9",
        "fta": "25",
        "tov": "0",
    }
    players = [
        make_stint("a", 2025, team, **player_stats) for team in ("BOS", "LAL", "MIA")
    ]
    players += [
        make_stint("a", 2025, "BOS", **player_stats | overrides)
        for overrides in ({"tov": "NA"}, {"lg": None})
    ]
    expected = [("a", 2025, 2, 300.0, 20.0, 10.0, 2.0, 0.1)]
    assert_rows(run("pace_adjusted_player_stats", players, teams), expected)


def test_lake_refresh_backlog(run):
    modified_day_by_key = {
        "bronze/stats/ingest_date=2026-01/a.csv": 2,
        "bronze/stats/ingest_date=2026-02/a.csv": 5,
        "bronze/stats/ingest_date=2026-03/": 9,
        "silver/ingest_date=2026-01/playerdata/a.parquet": 2,
        "silver/ingest_date=2026-01/teamdata/a.parquet": 1,
        "silver/ingest_date=2026-02/playerdata/a.parquet": 6,
        "silver/ingest_date=2026-02/teamdata/_SUCCESS": 6,
        "gold/playerdata/season=2015/a.parquet": 7,
        "gold/playerdata/season=2016/team=A/a.parquet": 6,
        "gold/playerdata/season=2016/team=B/a.parquet": 7,
        "gold/playerdata/season=2017/a.parquet": 5,
        "gold/playerdata/season=2018/a.PARQUET": 7,
    }
    objects = [
        {"object_key": f"f/{key}", "last_modified": utc(2026, 3, day), "size_bytes": 0}
        for key, day in modified_day_by_key.items()
    ]
    expected = [
        ("2026-01", "playerdata", "none", 0),
        ("2026-01", "teamdata", "clean", 0),
        ("2026-02", "playerdata", "publish", 10),
        ("2026-02", "teamdata", "clean", 0),
    ]
    result_df = run("lake_refresh_backlog", objects=objects)
    assert_rows(result_df.drop("feed", "landed_at", "cleaned_at"), expected)
