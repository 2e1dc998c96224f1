"""Safe casts: unparseable values become null, whether ANSI mode is on or off.

The expressions are written as SQL strings because a table needs dozens of them, and one JVM call
per column is much cheaper than one per operator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _force_codegen_split(expr: str) -> Column:
    """Repeat a numeric expression so that subexpression elimination moves it to its own method.

    When inlined, the casts for a whole table exceed the JVM's 8,000-byte method limit for JIT
    compilation, which makes the projection much slower.
    """
    return F.expr(f"{expr} - ({expr} - {expr})")


def _finite_or_null(expr: str) -> Column:
    # x % infinity is x for finite values and NaN otherwise.
    return _force_codegen_split(f"nanvl({expr} % double('inf'), NULL)")


def to_double(name: str) -> Column:
    """Parse a decimal string such as ``12``, ``.456`` or ``1e2``, ignoring surrounding spaces.

    The regex rejects Java-specific numeric literals such as ``1f`` or ``0x1p3``.
    """
    col = quoted(name)
    return _finite_or_null(
        rf"if({col} RLIKE r'\A[-+.0-9eE ]+\z', try_cast({col} AS DOUBLE), NULL)"
    )


def to_integer(name: str, sql_type: str = "INT") -> Column:
    """Parse a numeric string, truncating toward zero. Exponents and overflow yield null."""
    col = quoted(name)
    integer_expr = rf"""CASE
        WHEN {col} RLIKE r'\A *[-+]?[0-9]+(\.[0-9]*)? *\z'
            THEN try_cast(substring_index({col}, '.', 1) AS {sql_type})
        WHEN {col} RLIKE r'\A *[-+]?\.[0-9]+ *\z' THEN CAST(0 AS {sql_type})
    END"""
    return _force_codegen_split(integer_expr)


def to_boolean(name: str) -> Column:
    """Parse common boolean strings, ignoring case."""
    col = quoted(name)
    return F.expr(rf"""CASE
            WHEN {col} RLIKE r'(?i)\A *(true|t|yes|y|1) *\z' THEN true
            WHEN {col} RLIKE r'(?i)\A *(false|f|no|n|0) *\z' THEN false
        END""")


def to_date(name: str) -> Column:
    """Parse a valid calendar date in strict YYYY-MM-DD format."""
    col = quoted(name)
    pattern = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
    return F.expr(f"if({col} RLIKE r'{pattern}', try_cast({col} AS DATE), NULL)")


def cast_column(field: StructField, target_type: DataType) -> Column:
    """Cast a string or already typed column to ``target_type``."""
    if isinstance(field.dataType, StringType):
        if isinstance(target_type, DoubleType):
            return to_double(field.name)
        if isinstance(target_type, IntegralType):
            return to_integer(field.name, target_type.simpleString())
        if isinstance(target_type, BooleanType):
            return to_boolean(field.name)
        if isinstance(target_type, DateType):
            return to_date(field.name)
    cast_expr = f"try_cast({quoted(field.name)} AS {target_type.simpleString()})"
    return (
        _finite_or_null(cast_expr)
        if isinstance(target_type, DoubleType)
        else F.expr(cast_expr)
    )


def is_missing(field: StructField) -> Column:
    """Return true where the source value is null, blank or ``NA``."""
    col = quoted(field.name)
    if isinstance(field.dataType, StringType):
        return F.expr(f"{col} IS NULL OR trim({col}) IN ('', 'NA')")
    return F.expr(f"{col} IS NULL")
