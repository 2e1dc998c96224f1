"""Expressions that parse raw text files into lines and CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

_BYTE_ORDER_MARK = "﻿"

# A field is quoted only if it starts with a quote; embedded quotes are escaped by doubling.
_QUOTED = r'"((?:[^"]++|"")*+)"'
_FIELD = rf'(?:{_QUOTED}|(?!"))[^,]*+'


def _strip_bom(text: Column) -> Column:
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_lines(content: Column) -> Column:
    """Strip the byte-order mark and split file content on LF or CRLF line endings."""
    return split(_strip_bom(content), r"\r?\n")


def first_line(content: Column) -> Column:
    """Return the first element of ``split_lines`` without splitting the whole file."""
    return regexp_replace(_strip_bom(substring_index(content, "\n", 1)), r"\r\z", "")


def _unquote(field: Column) -> Column:
    pattern = rf"(?s)\A{_QUOTED}(.*)"
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_csv_line(line: Column) -> Column:
    """Parse a CSV line into an array of fields, or null if it has an unclosed quote.

    ``from_csv`` requires the same column order for all rows, but here the order varies by file.
    Only the few lines that contain a quote incur the cost of regex parsing.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), transform(fields, _unquote)
    )


def is_json_object(line: Column) -> Column:
    """Return true if the line is one complete JSON object with no trailing content.

    Spark's parsers stop after the first value, so the line is parsed as the first element of an
    array whose only other element must be the line's own checksum.
    """
    strict_options = {"allowSingleQuotes": "false"}
    checksum = xxhash64(line).cast("string")
    json_array = concat(lit("["), line, lit(","), checksum, lit("]"))
    trailing = F.slice(from_json(json_array, "ARRAY<STRING>", strict_options), 2, 2)
    return line.rlike(r"(?s)\A\s*\{.*\}\s*\z") & trailing.eqNullSafe(array(checksum))
