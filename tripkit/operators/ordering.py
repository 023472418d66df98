"""Presentation order for reports (reports themselves are written unsorted)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.schema import MONTH_NAMES


def order_by_key(report: DataFrame, key: str) -> DataFrame:
    """Rows in ascending ``key`` order (code-point order for text, nulls last) with a 1-based position.

    Reports have at most a few dozen rows, so one ordered window is cheap.
    """
    w = Window.orderBy(F.col(key).asc_nulls_last())
    return report.select(F.row_number().over(w).cast("int").alias("position"), *report.columns)


def order_by_month(report: DataFrame, column: str = "month") -> DataFrame:
    """Rows in calendar order of upper-case month names, with a 1-based position."""
    calendar = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.col(column))
    w = Window.orderBy(calendar.asc_nulls_last())
    return report.select(F.row_number().over(w).cast("int").alias("position"), *report.columns)
