"""Tests comparing each query with its reference SQL on the supplied and edge-case datasets."""

import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hooplake.queries import named_queries
from tests.support import assert_matches_sql, executed_plan

WITH_SQL = {
    name: (query, sql)
    for name, query in named_queries().items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql_and_stays_in_jvm(
    spark, any_dir, name, write_plans
):
    query, sql = WITH_SQL[name]
    result = query(spark, any_dir)
    assert_matches_sql(result, any_dir, sql)
    plan = "".join([*write_plans, executed_plan(result)])
    for operator in (
        "Cartesian",
        "NestedLoopJoin",
        "EvalPython",
        "InArrow",
        "InPandas",
    ):
        assert operator not in plan


@pytest.mark.parametrize(
    "name",
    [
        "gold_monthly_overwrite",
        "player_stint_upsert",
        "player_lookup",
        "season_row_gate",
        "stream_bronze_to_silver",
        "stream_standings",
    ],
)
def test_empty_input_returns_empty_result(spark, hostile_dir, tmp_path, name):
    for file in Path(hostile_dir).iterdir():
        pq.write_table(pq.read_schema(file).empty_table(), tmp_path / file.name)
    query, sql = WITH_SQL[name]
    assert_matches_sql(query(spark, str(tmp_path)), tmp_path, sql)


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in named_queries().values())
