"""Parse raw Bronze files (one row per file, with its text in ``body``) into one row per line.

Parsed rows keep the file's other columns and add ``line_no``, ``line`` and ``problem``, which is
null for a valid line and otherwise holds the rejection reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hooplake.functions.casts import quoted, to_date
from hooplake.functions.text import (
    parse_csv_line,
    first_line,
    is_json_object,
    split_lines,
)
from hooplake.schemas import CsvFileSpec

PIECE_LINES = 2_000

# Metadata key on ``body``, set by readers that have already repartitioned their files. Its value
# lists the feeds that have a file too large for a single task.
LARGE_FEEDS = "large_feeds"

GAME_LOG_SCHEMA = """
    game_id BIGINT, revision INT, lg STRING, season INT, game_date STRING,
    home STRUCT<team: STRING, pts: INT>, away STRUCT<team: STRING, pts: INT>, possessions INT
"""


def _split_into_chunks(files_df: DataFrame, lines: Column) -> DataFrame:
    """Replace ``body`` with one row per chunk of ``lines``, with its line offset in ``skipped``.

    Parsing costs far more than shuffling the text, so the chunks are repartitioned across all
    tasks. This avoids skew when one file holds much of the data. Small files that the reader has
    already repartitioned are not shuffled again.
    """
    chunks_expr = f"""inline(transform(
        sequence(0, size(lines) - 1, {PIECE_LINES}),
        skipped -> struct(skipped, slice(lines, skipped + 1, {PIECE_LINES}) AS lines)
    ))"""
    passthrough_columns = [quoted(name) for name in files_df.drop("body").columns]
    chunks_df = files_df.withColumn("lines", lines).selectExpr(
        *passthrough_columns, chunks_expr
    )
    partition_key = xxhash64(*passthrough_columns, "skipped")
    large_feeds = files_df.schema["body"].metadata.get(LARGE_FEEDS)
    if large_feeds is None or "feed" not in files_df.columns:
        return chunks_df.repartition(partition_key)
    if not large_feeds:
        return chunks_df
    is_large = col("feed").isin(large_feeds).eqNullSafe(True)
    # An explicit partition count stops AQE from coalescing highly compressible chunks into one task.
    num_partitions = int(files_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chunks_df.filter(~is_large).union(
        chunks_df.filter(is_large).repartition(num_partitions, partition_key)
    )


def _explode_numbered_lines(files_df: DataFrame, lines: Column) -> DataFrame:
    return (
        _split_into_chunks(files_df, lines)
        .select("*", posexplode("lines").alias("index", "line"))
        .withColumn("line_no", F.expr("skipped + index + 1"))
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it into every filter."""
    return explode(array(expr))


def _with_header(files_df: DataFrame, expected_columns: Column) -> DataFrame:
    header = coalesce(parse_csv_line(first_line(col("body"))), array())
    return files_df.withColumn("header", _evaluate_once(header)).withColumn(
        "missing", sort_array(array_except(expected_columns, "header"))
    )


def parse_csv_files(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse CSV lines, mapping fields to ``columns`` by name using each file's own header.

    Values remain strings, and ``NA`` and empty fields become null. Empty lines are skipped. A file
    with a missing column is rejected entirely and returned as a single row holding its full text.
    """
    passthrough_columns = files_df.drop("body").columns
    expected_columns = lit(list(columns))
    has_all_columns = size("missing") == 0
    body = col("body")
    field_indices = transform(
        expected_columns, lambda name: array_position("header", name).cast("int") - 1
    )
    lines = when(has_all_columns, split_lines(body)).otherwise(array(body))
    rejection_reason = (
        when(~has_all_columns, "missing_columns")
        .when(col("fields").isNull(), "open_quote")
        .when(size("fields") != size("header"), "field_count")
    )
    values = F.expr(
        "transform(slots, slot -> if(get(fields, slot) IN ('', 'NA'), NULL, get(fields, slot)))"
    )
    return (
        _explode_numbered_lines(
            _with_header(files_df, expected_columns).withColumn("slots", field_indices),
            lines,
        )
        .filter(~has_all_columns | ((col("line_no") > 1) & (col("line") != "")))
        .withColumn("fields", when(has_all_columns, parse_csv_line(col("line"))))
        .withColumn(
            "parsed",
            _evaluate_once(
                struct(rejection_reason.alias("problem"), values.alias("v"))
            ),
        )
        .selectExpr(
            *map(quoted, passthrough_columns),
            "line_no",
            "line",
            "parsed.problem",
            *[
                f"parsed.v[{index}] AS {quoted(name)}"
                for index, name in enumerate(columns)
            ],
        )
    )


def check_csv_files(files_df: DataFrame, specs: Sequence[CsvFileSpec]) -> DataFrame:
    """Report schema drift and malformed line counts for every file that matches a spec."""
    expected_columns = coalesce(
        *[
            when(col("file_name") == spec.file_name, lit(spec.schema.names))
            for spec in specs
        ]
    )
    known_files_df = files_df.filter(
        col("file_name").isin([spec.file_name for spec in specs])
    )
    drift_df = _with_header(known_files_df, expected_columns).select(
        *files_df.columns,
        array_join("missing", ",").alias("missing_columns"),
        array_join(sort_array(array_except("header", expected_columns)), ",").alias(
            "extra_columns"
        ),
        size("header").alias("width"),
    )
    valid_lines = F.filter(
        "data", lambda line: array_size(parse_csv_line(line)) == col("width")
    )
    return (
        _split_into_chunks(drift_df, split_lines(col("body")))
        .withColumn(
            "data", F.expr("filter(lines, (line, i) -> skipped + i > 0 AND line != '')")
        )
        .withColumns({"good": size(valid_lines), "total": size("data")})
        .groupBy(*drift_df.drop("body", "width").columns)
        .agg(
            F.sum("good").alias("good_lines"),
            F.expr("sum(total - good) AS malformed_lines"),
        )
        .withColumn("accepted", col("missing_columns") == "")
    )


def parse_game_logs(files_df: DataFrame) -> DataFrame:
    """Parse one JSON game report per non-empty line.

    A field with the wrong type becomes null; the other fields are preserved.
    """
    line = col("line")
    report = from_json(line, GAME_LOG_SCHEMA)
    return (
        _explode_numbered_lines(files_df, split_lines(col("body")))
        .filter(line != "")
        .withColumn("report", _evaluate_once(when(is_json_object(line), report)))
        .select(
            *files_df.drop("body").columns,
            "line_no",
            "line",
            when(col("report").isNull(), "not_an_object").alias("problem"),
            "report.*",
        )
        .withColumns(
            {
                "game_date": to_date("game_date"),
                "home_team": col("home.team"),
                "away_team": col("away.team"),
                "home_pts": col("home.pts"),
                "away_pts": col("away.pts"),
            }
        )
        .drop("home", "away")
    )
