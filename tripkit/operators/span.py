"""The observation span: denominators of every rate report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.functions.time import elapsed_days, elapsed_years
from tripkit.schema import PICKUP


def span_from_bounds(bounds: DataFrame, first: str = "first_pickup", last: str = "last_pickup", by: list[str] | None = None) -> DataFrame:
    """Span rows from partial (first, last) pickups, optionally per ``by`` keys."""
    by = by or []
    agg = [F.min(first).alias("first_pickup"), F.max(last).alias("last_pickup")]
    grouped = bounds.groupBy(*by).agg(*agg) if by else bounds.agg(*agg)
    return grouped.select(
        *by,
        "first_pickup",
        "last_pickup",
        elapsed_days("first_pickup", "last_pickup").alias("span_days"),
        elapsed_years("first_pickup", "last_pickup").alias("span_years"),
    )


def observation_span(trips: DataFrame, pickup: str = PICKUP) -> DataFrame:
    """First and last pickup over all trips, with complete days and years between.

    One global aggregation; an empty table gives one row of nulls.
    """
    bounds = trips.agg(F.min(pickup).alias("first_pickup"), F.max(pickup).alias("last_pickup"))
    return span_from_bounds(bounds)


def span_scalar(span: DataFrame, unit: str) -> Column:
    """``span_days`` or ``span_years`` of a one-row span as a lazy scalar subquery."""
    return span.select(unit).scalar()
