"""Division helpers that never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(numerator: Column, denominator: Column) -> Column:
    """Whole-number quotient truncated toward zero; NULL when the divisor is 0.

    The quotient is taken in double precision and truncated. For |numerator|
    below 2**52 the correctly rounded double quotient never crosses an integer
    boundary, so the result equals exact integer division; counts of trips
    stay far below that bound.
    """
    return F.when(denominator != 0, (numerator / denominator).cast("long"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Floating-point quotient, NULL (never Infinity or NaN) when the divisor is 0."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0)))
