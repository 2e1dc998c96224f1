"""Tests for casts, dates, ratios and text parsing."""

import json
import random
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col

from hooplake.functions import casts, dates, measures, text
from hooplake.session import temporary_settings
from tests import brute_force
from tests.samples import EDGE_CASE_NUMBERS, utc
from tests.support import assert_rows


def evaluate(spark, expression, values):
    df = spark.createDataFrame([(value,) for value in values], "v STRING")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_integer_truncates_toward_zero(spark, ansi):
    expected = {" 82 ": 82, "82.0": 82, "82.7": 82, "-3.9": -3, ".456": 0, "+5.": 5}
    expected |= {"2147483647.9": 2**31 - 1, "0.99999999999999999999": 0}
    expected |= dict.fromkeys(["NA", "", "3000000000", "1e2", ".", "-", "1.2.3"])
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, casts.to_integer("v"), expected) == list(
            expected.values()
        )


@pytest.mark.parametrize(
    ("sql_type", "cast"),
    [
        ("double", casts.to_double),
        ("int", casts.to_integer),
        ("boolean", casts.to_boolean),
    ],
)
def test_casts_match_python_reference_on_short_strings(spark, sql_type, cast):
    values = [
        "".join(chars)
        for size in range(5)
        for chars in product("01.-+e d\n", repeat=size)
    ]
    values += EDGE_CASE_NUMBERS + [
        "TRUE",
        " Yes",
        "t",
        "No ",
        "F",
        "n",
        "tbd",
        "\tyes",
        "yeſ",
        "-inf",
    ]
    assert evaluate(spark, cast("v"), values) == [
        brute_force.parse_value(v, sql_type) for v in values
    ]


def test_to_date_parses_only_valid_iso_dates(spark):
    invalid_dates = [
        "2025-02-29",
        "2025-1-1",
        "2025",
        " 2025-01-01",
        "2025-01-01T00",
        "0000-01-01",
        "TBD",
        None,
    ]
    actual = evaluate(spark, casts.to_date("v"), ["2024-02-29", *invalid_dates])
    assert actual == [date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_month_boundaries_use_utc_with_microsecond_precision(spark):
    timestamps = [
        utc(2025, 12, 31, 23, 59, 59, 999_999),
        utc(2026, 1, 1),
        utc(1969, 12, 31, 23),
    ]
    df = spark.createDataFrame(
        [(timestamp,) for timestamp in timestamps], "at TIMESTAMP"
    )
    actual = df.select(dates.utc_month("at"), dates.in_utc_month("at", "2025-12"))
    assert_rows(actual, [("2025-12", True), ("2026-01", False), ("1969-12", False)])


@pytest.mark.parametrize("month", ["2026-13", "2026-1", "../2026-01", "2026-01\n", ""])
def test_month_start_rejects_malformed_month(month):
    with pytest.raises(ValueError, match="YYYY-MM"):
        dates.month_start(month)


def test_ratio_of_sums_ignores_rows_with_nulls(spark):
    rows = [
        ("a", 1, 1),
        ("a", 1, 9),
        ("a", None, 50),
        ("a", 7, None),
        ("b", 0, 0),
        ("c", None, 3),
    ]
    shots = spark.createDataFrame(rows, "player STRING, made INT, tried INT")
    ratios = shots.groupBy("player").agg(measures.ratio_of_sums("made", "tried"))
    assert_rows(ratios, [("a", 0.2), ("b", None), ("c", None)])


def test_seasons_played_counts_across_bitset_boundary(spark):
    seasons = spark.createDataFrame(
        [(s,) for s in (1985, 2047, 2047, 2048, None)], "season INT"
    )
    assert_rows(seasons.agg(measures.seasons_played()), [(3,)])


def test_parse_csv_line_matches_stdlib_on_short_lines(spark):
    lines = [
        "".join(chars) for size in range(1, 8) for chars in product('a,"', repeat=size)
    ]
    rng = random.Random(0)
    lines += ["".join(rng.choices('é,,"" \\ ', k=12)) for _ in range(2_000)]
    assert evaluate(spark, text.parse_csv_line(col("v")), lines) == list(
        map(brute_force.csv_fields, lines)
    )


def test_parse_csv_line_handles_very_long_quoted_line(spark):
    line = '"' + 'say ""x"", ' * 50_000 + '"' + ",1" * 20_000
    (fields,) = evaluate(spark, text.parse_csv_line(col("v")), [line])
    assert fields == ['say "x", ' * 50_000] + ["1"] * 20_000


def test_is_json_object_matches_stdlib_parser(spark):
    valid = '{"id": 10, "lg": "a", "home": {"pts": -1.5e3}, "x": [true, null]}'
    # Truncate a sample line and apply single-character mutations at every position.
    mutations = [valid[:end] for end in range(len(valid))] + [
        valid.replace('"a"', "'a'")
    ]
    for i, char in product(range(len(valid)), ["", *"{}[],:\"'\\0\t x"]):
        mutations += [
            valid[:i] + char + valid[i + 1 :],
            valid[: i + 1] + char + valid[i + 1 :],
        ]

    def is_object(line):
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    actual = evaluate(spark, text.is_json_object(col("v")), mutations)
    assert [
        line for line, accepted in zip(mutations, actual) if accepted != is_object(line)
    ] == []


def test_is_json_object_requires_single_complete_object(spark):
    valid = ["{}", ' {"a": {"b": [1]}} ', '{"a": "}"}']
    invalid = [
        '{"a": 1',
        '{"a": {"b": 1}',
        "[{}]",
        "null",
        "{} x",
        '{"a": 1}, {"b": 2}',
        "{'a': 1}",
        " ",
    ]
    actual = evaluate(spark, text.is_json_object(col("v")), valid + invalid)
    assert actual == [True] * len(valid) + [False] * len(invalid)
