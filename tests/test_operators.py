"""Unit tests for the filter, cleansing, data quality and ranking operators."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from hooplake.operators import cleansing, filters, quality, ranking, trades
from hooplake.operators.quality import QualityError
from tests.support import assert_rows


def test_season_range_ends_at_current_year_by_default():
    assert filters.season_range() == range(2016, datetime.now(timezone.utc).year + 1)
    assert filters.seasons_until("2020-03") == range(2016, 2021)
    with pytest.raises(ValueError, match="before the first"):
        filters.season_range(2020, 2019)


def test_lookup_accepts_scalars_lists_and_none(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), (None, 2)], "id STRING, season INT")
    assert_rows(filters.lookup_rows(df, id="a"), [("a", 1)])
    assert_rows(filters.lookup_rows(df, id=["a", "b"], season=range(2, 4)), [("b", 2)])
    assert filters.lookup_rows(df, id=None).count() == 3
    assert filters.lookup_rows(df, id=[]).count() == 0
    assert filters.filter_season(df, "2").count() == 2


def test_add_ingest_month_accepts_date(spark):
    assert_rows(
        filters.add_ingest_month(spark.range(1), date(2026, 2, 28)), [(0, "2026-02")]
    )


def test_extracts_team_count_from_marker(spark):
    teams = spark.createDataFrame([("3TM",), ("TOT",), (None,)], "team STRING")
    assert_rows(
        trades.extract_team_count(teams), [("3TM", 3), ("TOT", None), (None, None)]
    )


def test_enforce_schema_handles_typed_input_and_preserves_extra_columns(spark):
    schema = StructType.fromDDL("day DATE, `a.b` INT, x DOUBLE, id STRING")
    df = spark.createDataFrame(
        [
            (7, -3.9, float("inf"), "kept", "2026-01-31"),
            (8, 3e10, float("nan"), None, "soon"),
        ],
        "id INT, `a.b` DOUBLE, x DOUBLE, other STRING, day STRING",
    )
    typed = cleansing.enforce_schema(df, schema)
    assert typed.columns == df.columns
    assert_rows(
        typed,
        [("7", -3, None, "kept", date(2026, 1, 31)), ("8", None, None, None, None)],
    )
    assert_rows(cleansing.enforce_schema(typed, schema), typed)
    with pytest.raises(QualityError, match="missing columns: day"):
        cleansing.enforce_schema(df.drop("day"), schema)


def test_imputes_nulls_only_when_default_or_mean_is_available(spark):
    rows = [
        ("a", 1.0, 5),
        ("a", None, None),
        (None, 5.0, 1),
        (None, None, 1),
        ("b", None, 1),
    ]
    ages = spark.createDataFrame(rows, "pos STRING, age DOUBLE, gs INT")
    by_position = cleansing.impute_missing(ages, {"gs": 0}, ["age"], ["pos"])
    assert_rows(
        by_position.filter("age_imputed OR age IS NULL"),
        [
            ("a", 1.0, 0, True, True),
            (None, 5.0, 1, True, False),
            ("b", None, 1, False, False),
        ],
    )
    overall = cleansing.impute_missing(ages, means=["age"])
    assert_rows(overall.filter("age_imputed").select("age"), [(3.0,)] * 3)


def test_deduplication_keeps_whole_rows_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", 2, None),
        ("a", None, "x"),
        (None, None, "only"),
    ]
    versions = spark.createDataFrame(rows, "id STRING, revision INT, note STRING")
    deduplicated = cleansing.deduplicate(versions, ["id"], ["revision"])
    assert_rows(deduplicated, [("a", 2, None), (None, None, "only")])


def test_quality_checks_raise_descriptive_errors(spark):
    df = spark.createDataFrame(
        [(2016, "1"), (2018, "2"), (None, "3")], "season INT, pts STRING"
    )
    assert quality.require_rows(df) == 3
    assert quality.require_rows(df, [2016, 2018]) == 2
    with pytest.raises(QualityError, match="season 2017, 2019"):
        quality.require_rows(df, range(2016, 2020))
    with pytest.raises(ValueError, match="no rows"):
        quality.require_rows(df.limit(0))
    with pytest.raises(QualityError, match="pts is string, not double"):
        quality.require_schema(df, StructType.fromDDL("season INT, pts DOUBLE"))


@pytest.mark.parametrize("k", [0, 3, 1_000])
def test_top_k_ranks_by_sort_order_across_partitions(spark, k):
    scores = spark.range(100, numPartitions=7).withColumn("score", col("id") % 10)
    expected = sorted(
        ((n, n % 10) for n in range(100)), key=lambda row: (-row[1], row[0])
    )[:k]
    actual = ranking.top_k(scores, [desc("score"), "id"], k)
    assert_rows(actual, [(rank, *row) for rank, row in enumerate(expected, start=1)])
    assert_rows(
        actual.filter("place = 2").select("id"), [row[:1] for row in expected[1:2]]
    )


def test_preview_is_deterministic_without_explicit_order(spark):
    assert_rows(ranking.preview(spark.range(50).repartition(5), 2), [(1, 0), (2, 1)])
