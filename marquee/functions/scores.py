"""Numeric column expressions shared by rankings and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, col, floor, lit, sqrt, try_divide, zip_with

# Compare scores at nine decimal places so that floating-point summation order cannot affect ranks.
SCALE = 1e9
# Scores that differ by more than this cannot tie after rounding.
TIE_MARGIN = 2 / SCALE


def round_score(score_col: str) -> Column:
    """Round a score to the precision used for comparisons."""
    return floor(col(score_col) * SCALE + 0.5) / SCALE


def ranking_order(*score_cols: str, then: str) -> list[Column]:
    """Return the standard ranking order: rounded scores descending, with ties broken by ``then`` ascending."""
    return [*(round_score(score_col).desc() for score_col in score_cols), col(then)]


def l2_norm(vector: Column | str) -> Column:
    """Return the Euclidean norm of an array of doubles."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of doubles."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0 or null."""
    return try_divide(part * 100.0, total)


def lift_percent(value: Column, baseline: Column) -> Column:
    """Return the percentage lift of ``value`` over ``baseline``, or null if ``baseline`` is 0 or null."""
    return percent(value - baseline, baseline)
