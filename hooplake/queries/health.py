"""Data quality queries: cast failures, rows dropped on publish, and cross-table reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, lit

from hooplake.analytics import audits, reconciliation, snapshots
from hooplake.operators.cleansing import (
    cast_player_columns,
    drop_missing,
    impute_missing,
)
from hooplake.operators.quality import check_schema, require_columns
from hooplake.operators.ranking import preview
from hooplake.plans.gold import audit_row_outcomes
from hooplake.queries import inputs
from hooplake.queries.inputs import (
    GAME_CTES,
    IN_SEASONS,
    IS_COMBINED,
    IS_CURRENT_TEAM,
    PLAYER_CTES,
    SEASONS,
    TEAM_CTES,
    sql_latest_snapshot,
    sql_schema_check,
    sql_cast,
)
from hooplake.schemas import PLAYERS, TEAM_CODES, TEAMS, Dataset
from hooplake.sources.lake import Lake

_HAS_KEY = "player_id IS NOT NULL AND season IS NOT NULL AND team IS NOT NULL"


def _with_dataset_name(report_df: DataFrame, dataset: Dataset) -> DataFrame:
    return report_df.select(lit(dataset.name).alias("dataset"), "*")


def silver_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, castable and uncastable values per snapshot and stat column."""

    def check_table(table_name: str, dataset: Dataset) -> DataFrame:
        silver_df = inputs.table(spark, data_dir, table_name)
        require_columns(silver_df, dataset.schema.names)
        return _with_dataset_name(
            check_schema(silver_df, dataset.stat_schema, by=["ingest_date"]), dataset
        )

    return check_table("player_totals", PLAYERS).union(
        check_table("team_seasons", TEAMS)
    )


SILVER_SCHEMA_CHECK_SQL = f"""
    SELECT 'playerdata' AS dataset, * FROM ({sql_schema_check("player_totals", PLAYERS)})
    UNION ALL SELECT 'teamdata', * FROM ({sql_schema_check("team_seasons", TEAMS)})
"""


def season_row_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count publishable rows per snapshot and season; flag empty seasons that block publishing."""
    player_report_df = audits.season_row_report(
        inputs.table(spark, data_dir, "player_totals"), SEASONS, TEAM_CODES
    )
    team_report_df = audits.season_row_report(
        inputs.table(spark, data_dir, "team_seasons"), SEASONS
    )
    return _with_dataset_name(player_report_df, PLAYERS).union(
        _with_dataset_name(team_report_df, TEAMS)
    )


SEASON_ROW_GATE_SQL = f"""
    WITH found AS (
        SELECT 'playerdata' AS dataset, ingest_date, season, {IS_CURRENT_TEAM} AS counts
        FROM player_totals
        UNION ALL SELECT 'teamdata', ingest_date, season, true FROM team_seasons
    ),
    expected AS (
        SELECT *, unnest(range({SEASONS.start}, {SEASONS.stop}))::INTEGER AS season
        FROM (SELECT DISTINCT dataset, ingest_date FROM found)
    )
    SELECT dataset, ingest_date, season, count(*) FILTER (counts) AS row_count,
        row_count > 0 AS passed,
        bool_and(passed) OVER (PARTITION BY dataset, ingest_date) AS month_passed
    FROM expected LEFT JOIN found USING (dataset, ingest_date, season)
    GROUP BY dataset, ingest_date, season
"""


def gold_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver player rows by publish outcome and quarantine the dropped rows."""
    silver_df = inputs.table(spark, data_dir, "player_totals")
    return audit_row_outcomes(silver_df, Lake.temporary(spark), SEASONS)


GOLD_ROW_ACCOUNTING_SQL = f"""
    WITH {PLAYER_CTES}
    SELECT ingest_date,
        CASE WHEN season IS NULL THEN 'season_missing'
            WHEN NOT {IN_SEASONS} THEN 'season_out_of_range'
            WHEN {IS_CURRENT_TEAM} THEN 'published'
            WHEN {IS_COMBINED} THEN 'combined_row'
            WHEN team IS NULL THEN 'team_missing'
            ELSE 'unknown_team' END AS outcome,
        count(*) AS row_count, sum(pts) AS pts
    FROM typed_players GROUP BY ALL
"""


def team_code_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the team codes in each snapshot and count their rows and players."""
    return audits.team_code_census(inputs.table(spark, data_dir, "player_totals"))


TEAM_CODE_CENSUS_SQL = f"""
    SELECT ingest_date, team,
        CASE WHEN {IS_CURRENT_TEAM} THEN 'current' WHEN {IS_COMBINED} THEN 'combined'
            WHEN team IS NULL THEN 'missing' ELSE 'unknown' END AS kind,
        count(*) AS row_count, count(DISTINCT player_id) AS players,
        min(season) AS first_season, max(season) AS last_season
    FROM player_totals GROUP BY ALL
"""


def stat_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the player rows that violate each stat consistency rule, per snapshot."""
    return audits.stat_rule_violations(inputs.table(spark, data_dir, "player_totals"))


STAT_RULE_VIOLATIONS_SQL = f"""
    WITH {PLAYER_CTES},
    verdicts AS (
        SELECT ingest_date,
            abs(fg - (x2p + x3p)) <= 0.001 AS fg_sum,
            abs(fga - (x2pa + x3pa)) <= 0.001 AS fga_sum,
            abs(pts - (2 * x2p + 3 * x3p + ft)) <= 0.001 AS pts_sum,
            abs(trb - (orb + drb)) <= 0.001 AS trb_sum,
            fg <= fga AS fg_within_attempts, x3p <= x3pa AS x3p_within_attempts,
            gs <= g AS starts_within_games, mp >= 0 AS minutes_not_negative
        FROM typed_players
    )
    SELECT ingest_date, rule_name, count(holds) AS checked,
        count(*) FILTER (NOT holds) AS violations, count(*) FILTER (holds IS NULL) AS skipped
    FROM verdicts UNPIVOT INCLUDE NULLS (holds FOR rule_name IN (COLUMNS(* EXCLUDE (ingest_date))))
    GROUP BY ALL
"""


def impute_missing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with null keys; impute age with the season/position mean and starts with 0."""
    typed_df = cast_player_columns(
        inputs.read_latest_snapshot(spark, data_dir, "player_totals")
    )
    valid_df = drop_missing(typed_df, PLAYERS.key).select(
        *PLAYERS.key, "pos", "age", "gs", "x3p_percent"
    )
    return impute_missing(
        valid_df, constants={"gs": 0}, means=["age"], by=["season", "pos"]
    )


IMPUTE_MISSING_STATS_SQL = f"""
    WITH {PLAYER_CTES}
    SELECT player_id, season, team, pos,
        coalesce(p.age, avg(p.age) OVER peers) AS age, coalesce(p.gs, 0) AS gs, x3p_percent,
        p.age IS NULL AND count(p.age) OVER peers > 0 AS age_imputed, p.gs IS NULL AS gs_imputed
    FROM newest_players p WHERE {_HAS_KEY}
    WINDOW peers AS (PARTITION BY season, pos)
"""


def recover_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows missing a player ID, recovering it where name and league match exactly one ID."""
    recovered_df = audits.recover_player_ids(
        inputs.read_latest_snapshot(spark, data_dir, "player_totals")
    )
    return recovered_df.select(
        "lg", "season", "team", "player", "candidates", "recovered_id"
    )


RECOVER_PLAYER_IDS_SQL = f"""
    WITH newest AS {sql_latest_snapshot("player_totals")}
    SELECT lg, season, team, player, candidates, if(candidates = 1, id, NULL) AS recovered_id
    FROM newest own, LATERAL (
        SELECT count(DISTINCT player_id) AS candidates, min(player_id) AS id FROM newest other
        WHERE other.lg = own.lg AND lower(other.player) = lower(own.player)
    )
    WHERE player_id IS NULL
"""


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate player keys per snapshot, both exact duplicates and conflicting rows."""
    return snapshots.find_duplicate_keys(inputs.table(spark, data_dir, "player_totals"))


REPEATED_KEY_REPORT_SQL = f"""
    SELECT ingest_date, player_id, season, team, sum(n)::BIGINT AS copies, count(*) AS variants,
        min({sql_cast("pts", "double")}) AS min_pts, max({sql_cast("pts", "double")}) AS max_pts
    FROM (SELECT *, count(*) AS n FROM player_totals WHERE {_HAS_KEY} GROUP BY ALL)
    GROUP BY ALL HAVING copies > 1
"""


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player keys added, removed or changed between the two latest snapshots."""
    return snapshots.latest_changes(inputs.table(spark, data_dir, "player_totals"))


SNAPSHOT_CHANGES_SQL = f"""
    WITH aged AS (
        SELECT * EXCLUDE (ingest_date), dense_rank() OVER (ORDER BY ingest_date DESC) AS recency
        FROM player_totals QUALIFY {_HAS_KEY}
    ),
    newer AS (SELECT * EXCLUDE (recency) FROM aged WHERE recency = 1),
    older AS (SELECT * EXCLUDE (recency) FROM aged WHERE recency = 2),
    differing AS ((FROM newer EXCEPT FROM older) UNION (FROM older EXCEPT FROM newer))
    SELECT player_id, season, team,
        CASE WHEN max(recency) = 1 THEN 'added' WHEN min(recency) = 2 THEN 'removed'
            ELSE 'changed' END AS change_kind,
        max({sql_cast("pts", "double")}) FILTER (recency = 2) AS old_pts,
        max({sql_cast("pts", "double")}) FILTER (recency = 1) AS new_pts
    FROM aged SEMI JOIN differing USING (player_id, season, team)
    WHERE recency <= 2 GROUP BY ALL
"""


def player_stint_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of player stints, with each version's validity period."""
    return snapshots.stint_history(inputs.table(spark, data_dir, "player_totals"))


PLAYER_STINT_HISTORY_SQL = f"""
    WITH {PLAYER_CTES},
    months AS (
        SELECT ingest_date, lead(ingest_date) OVER (ORDER BY ingest_date) AS next_month
        FROM player_totals GROUP BY ingest_date
    ),
    monthly AS (
        FROM typed_players JOIN months USING (ingest_date) WHERE {_HAS_KEY}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY player_id, season, team, ingest_date ORDER BY g DESC, mp DESC, pts DESC
        )
    ),
    marked AS (
        SELECT *, (ingest_date, g, mp, pts) IS DISTINCT FROM lag((next_month, g, mp, pts)) OVER (
            PARTITION BY player_id, season, team ORDER BY ingest_date
        ) AS opens FROM monthly
    ),
    versions AS (
        SELECT *, max(ingest_date) FILTER (opens) OVER (
            PARTITION BY player_id, season, team ORDER BY ingest_date
        ) AS valid_from FROM marked
    )
    SELECT player_id, season, team, valid_from,
        last(next_month ORDER BY ingest_date) AS valid_to, g, mp, pts
    FROM versions GROUP BY ALL
"""


def player_stints_as_of(
    spark: SparkSession, data_dir: str, month: str = "2026-01"
) -> DataFrame:
    """Return the stint versions in effect as of ``month``, with their validity periods."""
    return snapshots.as_of(player_stint_history(spark, data_dir), month)


PLAYER_STINTS_AS_OF_SQL = f"""
    FROM ({PLAYER_STINT_HISTORY_SQL})
    WHERE valid_from <= '2026-01' AND coalesce(valid_to > '2026-01', true)
"""


def snapshot_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` rows of the latest team snapshot, as stored, by descending season."""
    string_cols = ["lg", "team", "abbreviation", "w", "l"]
    snapshot_df = inputs.read_latest_snapshot(spark, data_dir, "team_seasons").select(
        "season", *string_cols
    )
    return preview(
        snapshot_df, n, [desc_nulls_last("season"), *map(asc_nulls_last, string_cols)]
    )


SNAPSHOT_PREVIEW_SQL = f"""
    SELECT row_number() OVER (ORDER BY season DESC, lg, team, abbreviation, w, l)::INTEGER
        AS row_no, season, lg, team, abbreviation, w, l
    FROM {sql_latest_snapshot("team_seasons")} QUALIFY row_no <= 20
"""


def trade_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each traded player's combined row against their per-team stints."""
    return reconciliation.reconcile_trade_totals(
        inputs.read_latest_snapshot(spark, data_dir, "player_totals")
    )


TRADE_TOTALS_RECONCILIATION_SQL = f"""
    WITH {PLAYER_CTES}
    SELECT player_id, season,
        (max(team[1]) FILTER ({IS_COMBINED}))::INTEGER AS declared_teams,
        count(DISTINCT team) FILTER (NOT {IS_COMBINED}) AS stint_teams,
        max(pts) FILTER ({IS_COMBINED}) AS combined_pts,
        sum(pts) FILTER (NOT {IS_COMBINED}) AS stint_pts,
        CASE WHEN declared_teams IS NULL THEN 'no_combined_row'
            WHEN declared_teams <> stint_teams THEN 'team_count_differs'
            WHEN combined_pts IS NULL OR stint_pts IS NULL THEN 'points_unknown'
            WHEN abs(combined_pts - stint_pts) > 0.001 THEN 'points_differ'
            ELSE 'ok' END AS status
    FROM newest_players WHERE {_HAS_KEY}
    GROUP BY player_id, season HAVING declared_teams IS NOT NULL OR stint_teams > 1
"""


def team_points_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each team's points in the team table against the sum of its players' points."""
    return reconciliation.reconcile_team_points(
        inputs.load_stints(spark, data_dir), inputs.load_teams(spark, data_dir)
    )


TEAM_POINTS_RECONCILIATION_SQL = f"""
    WITH {PLAYER_CTES}, {TEAM_CTES}
    SELECT lg, season, team,
        count(*) FILTER (is_stint) AS stints, count(*) FILTER (NOT is_stint) AS team_rows,
        sum(pts) FILTER (is_stint) AS player_pts, max(pts) FILTER (NOT is_stint) AS team_pts,
        player_pts / nullif(team_pts, 0) AS coverage
    FROM (
        SELECT lg, season, team, pts, true AS is_stint FROM stints WHERE lg IS NOT NULL
        UNION ALL SELECT lg, season, abbreviation, pts_per_game * g, false FROM clubs
    )
    GROUP BY lg, season, team
"""


def team_record_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams whose published win-loss record does not match the game feed."""
    teams_df = inputs.load_teams(spark, data_dir)
    game_reports_df = inputs.load_game_reports(spark, data_dir)
    return reconciliation.reconcile_team_records(teams_df, game_reports_df, SEASONS)


TEAM_RECORD_RECONCILIATION_SQL = f"""
    WITH {TEAM_CTES}, {GAME_CTES}
    SELECT lg, season, team, max(w) AS published_w, max(l) AS published_l,
        count(*) FILTER (won) AS game_w, count(*) FILTER (NOT won) AS game_l,
        CASE WHEN count(won) = count(*) THEN 'no_team_row'
            WHEN count(won) = 0 THEN 'no_games'
            WHEN published_w IS NULL OR published_l IS NULL THEN 'record_unknown'
            WHEN published_w <> game_w OR published_l <> game_l THEN 'record_differs'
        END AS problem
    FROM (
        SELECT lg, season, abbreviation AS team, w, l, NULL AS won FROM clubs
        UNION ALL SELECT lg, season, team, NULL, NULL, won FROM sides WHERE {IN_SEASONS}
    )
    GROUP BY lg, season, team HAVING problem IS NOT NULL
"""
