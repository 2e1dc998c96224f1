"""Aggregate measures. Rates are always ratios of sums, never averages of stored rates."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, collect_set, expr, lit, size, try_divide

# Maps each shooting percentage to its (made, attempted) expressions. Effective field goal
# percentage weights three-pointers by 1.5 (Kubatko, Oliver, Pelton and Rosenbaum, 2007).
SHOOTING = {
    "fg_percent": ("fg", "fga"),
    "x2p_percent": ("x2p", "x2pa"),
    "x3p_percent": ("x3p", "x3pa"),
    "ft_percent": ("ft", "fta"),
    "e_fg_percent": ("fg + 0.5 * x3p", "fga"),
}


def all_present(*names: str) -> Column:
    """Return true where all the given columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in names), lit(True))


def paired_sum(value_expr: str, paired_expr: str) -> Column:
    """Sum the SQL expression ``value_expr`` over rows where ``paired_expr`` is also non-null."""
    return expr(f"sum(if(({paired_expr}) IS NULL, NULL, {value_expr}))")


def ratio_of_sums(numerator: str, denominator: str) -> Column:
    """Divide the sums of two SQL expressions over rows where both are non-null.

    Including rows with only one value would bias the ratio. The result is null if no rows
    qualify or the denominator sums to 0.
    """
    return try_divide(
        paired_sum(numerator, denominator), paired_sum(denominator, numerator)
    )


def seasons_played(season: Column | str = "season") -> Column:
    """Count a player's distinct seasons without the extra shuffle of ``countDistinct``."""
    return size(collect_set(season)).cast("bigint")


def per_game(*stats: str) -> list[Column]:
    """Return a ``<stat>_per_game`` aggregate for each of the given player totals."""
    return [ratio_of_sums(stat, "g").alias(f"{stat}_per_game") for stat in stats]


def shooting_ratios(*names: str) -> list[Column]:
    """Return aggregates for the given shooting percentages (default: all)."""
    return [ratio_of_sums(*SHOOTING[name]).alias(name) for name in names or SHOOTING]
