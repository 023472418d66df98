"""The five trip reports and the fused hourly report.

Every report is an aggregation whose output is tiny (an hour, a month or a
borough per row). The plans therefore aggregate trips first, by a small key
such as (hour, month) or the zone id, and only then join the zone lookup or
the observation span. No unaggregated trip is shuffled or joined, so a zone
holding a large share of the trips costs nothing extra: partial (map-side)
aggregation collapses it before the exchange.

Rates divide a count by the span's complete days or years and truncate
(``trips`` is NULL when the span is 0). Speeds are a ratio of sums:
total distance over total whole-second duration in hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tripkit.functions.arith import int_div, safe_divide
from tripkit.functions.time import elapsed_days, elapsed_seconds, elapsed_years, month_number, name_of_month, pickup_hour
from tripkit.operators.span import span_from_bounds, span_scalar
from tripkit.operators.zones import join_zones
from tripkit import session
from tripkit.schema import (
    AVERAGE_SPEED,
    AVERAGE_TIPS,
    DISTANCE,
    DO_ID,
    DROPOFF,
    PICKUP,
    PU_ID,
    TIP,
    TRIPS_AND_SPEED_PER_HOUR,
    TRIPS_PER_BOROUGH,
    TRIPS_PER_HOUR,
    TRIPS_PER_MONTH,
    TRIPS_PER_MONTH_NUMBER,
)

# ---------------------------------------------------------------- partials


def _first_and_last() -> list[Column]:
    return [F.min(PICKUP).alias("first_pickup"), F.max(PICKUP).alias("last_pickup")]


def zone_partials(trips: DataFrame, id_col: str, by: list[str] | tuple = (), with_tips: bool = False, with_bounds: bool = False) -> DataFrame:
    """Per zone id: trip count (and tip sum, and first and last pickup). One row per id in use."""
    aggs = [F.count(F.lit(1)).alias("n"), *(_first_and_last() if with_bounds else [])]
    if with_tips:
        aggs.append(F.sum(TIP).alias("tip_sum"))
    return trips.groupBy(*by, F.col(id_col).alias("zone_id")).agg(*aggs)


def report_partials(trips: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """All partial sums of a report set in one pass over trips.

    Grouping sets ((hour, month), (pickup id), (drop-off id)) — each within
    the ``by`` columns — read the six needed columns once and shuffle only a
    few hundred partial rows per task. ``g_hm``, ``g_pu`` and ``g_do`` are 0
    on the rows of their set.
    """
    by = list(by)
    base = trips.select(
        *by,
        pickup_hour(PICKUP).alias("hour"),
        month_number(PICKUP).alias("month"),
        F.col(PU_ID).alias("pu_id"),
        F.col(DO_ID).alias("do_id"),
        F.col(DISTANCE).alias("distance"),
        elapsed_seconds(PICKUP, DROPOFF).alias("secs"),
        F.col(TIP).alias("tip"),
        F.col(PICKUP).alias("pickup"),
    )
    sets = [[*by, "hour", "month"], [*by, "pu_id"], [*by, "do_id"]]
    return base.groupingSets(sets, *by, "hour", "month", "pu_id", "do_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("distance").alias("distance"),
        F.sum("secs").alias("seconds"),
        F.sum("tip").alias("tip_sum"),
        F.min("pickup").alias("first_pickup"),
        F.max("pickup").alias("last_pickup"),
        F.grouping("hour").alias("g_hm"),
        F.grouping("pu_id").alias("g_pu"),
        F.grouping("do_id").alias("g_do"),
    )


def split_partials(partials: DataFrame, by: list[str] | tuple = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(hour-month partials, pickup-zone counts, drop-off-zone counts and tips) from ``report_partials``."""
    by = list(by)
    hm = partials.where(F.col("g_hm") == 0).select(*by, "hour", "month", "n", "distance", "seconds", "first_pickup", "last_pickup")
    pu = partials.where(F.col("g_pu") == 0).select(*by, F.col("pu_id").alias("zone_id"), "n")
    do = partials.where(F.col("g_do") == 0).select(*by, F.col("do_id").alias("zone_id"), "n", "tip_sum")
    return hm, pu, do


# --------------------------------------------------------------- finishers


def _attach_span(df: DataFrame, span, unit: str, by) -> DataFrame:
    """Add the span column: joined per ``by`` group, a scalar subquery, or a known value (a Row).

    Without a span, it follows from the first and last pickup that each row of
    ``df`` carries. ``df`` then has one row per hour, month or zone id, so the
    window over all of them is small, and trips need no second scan.
    """
    if span is None:
        rows = Window.partitionBy()
        elapsed = elapsed_days if unit == "span_days" else elapsed_years
        bounds = df.withColumns({"first_pickup": F.min("first_pickup").over(rows), "last_pickup": F.max("last_pickup").over(rows)})
        return bounds.withColumn(unit, elapsed("first_pickup", "last_pickup"))
    if by:
        return df.join(span.select(*by, unit), on=list(by), how="left")
    if isinstance(span, Row):
        return df.withColumn(unit, F.lit(span[unit]).cast("long"))
    return df.withColumn(unit, span_scalar(span, unit))


def _rate(counts: DataFrame, key: str, span, unit: str, by, with_counts: bool = False) -> DataFrame:
    return _divided(_attach_span(counts, span, unit, by), key, unit, by, with_counts)


def _divided(with_span: DataFrame, key: str, unit: str, by=(), with_counts: bool = False) -> DataFrame:
    extra = [F.col("n").alias("n_trips"), F.col(unit)] if with_counts else []
    return with_span.select(*by, key, int_div(F.col("n"), F.col(unit)).alias("trips"), *extra)


def borough_rates(pu: DataFrame, zones: DataFrame, span: DataFrame | Row, lookup: bool = False, by=()) -> DataFrame:
    labeled = join_zones(pu, zones, "zone_id", label="borough", lookup=lookup)
    counts = labeled.groupBy(*by, "borough").agg(F.sum("n").alias("n"))
    return _rate(counts, "borough", span, "span_days", by)


def hour_rates(hm: DataFrame, span: DataFrame | Row, by=()) -> DataFrame:
    counts = hm.groupBy(*by, "hour").agg(F.sum("n").alias("n"))
    return _rate(counts, "hour", span, "span_days", by)


def month_rates(hm: DataFrame, span: DataFrame | Row, by=(), label: str = "name") -> DataFrame:
    counts = hm.groupBy(*by, "month").agg(F.sum("n").alias("n"))
    if label == "name":
        counts = counts.withColumn("month", name_of_month("month"))
    return _rate(counts, "month", span, "span_years", by)


def hour_speeds(hm: DataFrame, by=()) -> DataFrame:
    sums = hm.groupBy(*by, "hour").agg(F.sum("distance").alias("distance"), F.sum("seconds").alias("seconds"))
    return sums.select(*by, "hour", safe_divide(F.col("distance"), F.col("seconds") / 3600.0).alias("avg_speed"))


def hour_profile(hm: DataFrame, span: DataFrame | Row | None, by=(), with_counts: bool = False) -> DataFrame:
    sums = hm.groupBy(*by, "hour").agg(
        F.sum("n").alias("n"),
        F.sum("distance").alias("distance"),
        F.sum("seconds").alias("seconds"),
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
    )
    extra = [F.col("n").alias("n_trips"), "span_days"] if with_counts else []
    return _attach_span(sums, span, "span_days", by).select(
        *by,
        "hour",
        int_div(F.col("n"), F.col("span_days")).alias("trips"),
        safe_divide(F.col("distance"), F.col("seconds") / 3600.0).alias("avg_speed"),
        *extra,
    )


def borough_tips(do: DataFrame, zones: DataFrame, lookup: bool = False, by=()) -> DataFrame:
    labeled = join_zones(do, zones, "zone_id", label="destination_borough", lookup=lookup)
    sums = labeled.groupBy(*by, "destination_borough").agg(F.sum("tip_sum").alias("tips"), F.sum("n").alias("n"))
    return sums.select(*by, "destination_borough", safe_divide(F.col("tips"), F.col("n")).alias("avg_tips"))


# ------------------------------------------------------ standalone reports


def trips_per_borough(
    trips: DataFrame, zones: DataFrame, span: DataFrame | None = None, lookup: bool = False, with_counts: bool = False
) -> DataFrame:
    """Report 1: pickups per day by pickup borough (``lookup`` picks one label per id).

    ``with_counts`` adds the raw count ``n_trips`` and the ``span_days``
    denominator, which makes truncated rates checkable.
    """
    # The span covers trips of unmatched zones too, so it is taken before the join.
    partials = _attach_span(zone_partials(trips, PU_ID, with_bounds=span is None), span, "span_days", ())
    labeled = join_zones(partials, zones, "zone_id", label="borough", lookup=lookup)
    counts = labeled.groupBy("borough", "span_days").agg(F.sum("n").alias("n"))
    return _divided(counts, "borough", "span_days", with_counts=with_counts)


def trips_per_hour(trips: DataFrame, span: DataFrame | None = None, with_counts: bool = False) -> DataFrame:
    """Report 2: pickups per day by pickup hour (``with_counts`` adds count and denominator)."""
    counts = trips.groupBy(pickup_hour(PICKUP).alias("hour")).agg(F.count(F.lit(1)).alias("n"), *_first_and_last())
    return _rate(counts, "hour", span, "span_days", (), with_counts)


def trips_per_month(trips: DataFrame, span: DataFrame | None = None, label: str = "name", with_counts: bool = False) -> DataFrame:
    """Report 3: pickups per year by calendar month, all years pooled (month name or number).

    ``with_counts`` adds the raw count and the ``span_years`` denominator.
    """
    counts = trips.groupBy(month_number(PICKUP).alias("month")).agg(F.count(F.lit(1)).alias("n"), *_first_and_last())
    if label == "name":
        counts = counts.withColumn("month", name_of_month("month"))
    return _rate(counts, "month", span, "span_years", (), with_counts)


def trips_per_month_number(trips: DataFrame, span: DataFrame | None = None, with_counts: bool = False) -> DataFrame:
    """Report 3 keyed by month number 1 to 12."""
    return trips_per_month(trips, span, label="number", with_counts=with_counts)


def average_speed_by_hour(trips: DataFrame) -> DataFrame:
    """Report 4: total distance over total trip hours, by pickup hour."""
    sums = trips.groupBy(pickup_hour(PICKUP).alias("hour")).agg(
        F.sum(DISTANCE).alias("distance"), F.sum(elapsed_seconds(PICKUP, DROPOFF)).alias("seconds")
    )
    return sums.select("hour", safe_divide(F.col("distance"), F.col("seconds") / 3600.0).alias("avg_speed"))


def average_tip_by_borough(trips: DataFrame, zones: DataFrame, lookup: bool = False) -> DataFrame:
    """Report 5: mean tip by drop-off borough over matched trips."""
    return borough_tips(zone_partials(trips, DO_ID, with_tips=True), zones, lookup=lookup)


def hourly_profile(trips: DataFrame, span: DataFrame | None = None, with_counts: bool = False) -> DataFrame:
    """Reports 2 and 4 fused: pickups per day and average speed by hour, one aggregation.

    ``with_counts`` adds the raw count and the ``span_days`` denominator.
    """
    sums = trips.groupBy(pickup_hour(PICKUP).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(DISTANCE).alias("distance"),
        F.sum(elapsed_seconds(PICKUP, DROPOFF)).alias("seconds"),
        *_first_and_last(),
    )
    return hour_profile(sums, span, with_counts=with_counts)


# ------------------------------------------------------------ report sets


def build_reports(
    trips: DataFrame,
    zones: DataFrame,
    optimized: bool = False,
    by: list[str] | tuple = (),
    month_label: str = "name",
    materialize: bool = True,
) -> dict[str, DataFrame]:
    """The named reports of one run, sharing one span.

    Standard: reports 1-5 with every lookup row joined. Optimized: reports 1,
    2-4 (fused), 3 and 5 with one label per id. Trips are read once, into
    one small table of partial sums (``report_partials``); with
    ``materialize`` that table is stored once under the checkpoint folder, so every report, the span and
    every later write reuse it instead of rescanning trips (without it,
    column pruning gives each report its own scan). ``by`` adds grouping
    columns (such as the pickup year) with a span per group.
    """
    by = list(by)
    partials = report_partials(trips, by)
    if materialize:
        partials = session.materialize(partials, "report-partials")
    return reports_from_partials(partials, zones, optimized, by, month_label, stored=materialize)


def reports_from_partials(
    partials: DataFrame,
    zones: DataFrame,
    optimized: bool = False,
    by: list[str] | tuple = (),
    month_label: str = "name",
    stored: bool = True,
) -> dict[str, DataFrame]:
    """The named reports of one run from partial sums (``report_partials``) of one or several sets of trips.

    Partial sums of several sets may simply be stacked: every report sums them
    before it divides. ``stored`` says that reading them is cheap.
    """
    by = list(by)
    hm, pu, do = split_partials(partials, by)
    span = span_from_bounds(hm, by=by)
    if stored and not by:
        # The partial sums are stored, so the one-row span is read once and
        # every report uses its values instead of re-running a subquery.
        span = span.first()
    reports: dict[str, DataFrame] = {TRIPS_PER_BOROUGH: borough_rates(pu, zones, span, lookup=optimized, by=by)}
    if optimized:
        reports[TRIPS_AND_SPEED_PER_HOUR] = hour_profile(hm, span, by=by)
    else:
        reports[TRIPS_PER_HOUR] = hour_rates(hm, span, by=by)
    month_report = TRIPS_PER_MONTH if month_label == "name" else TRIPS_PER_MONTH_NUMBER
    reports[month_report] = month_rates(hm, span, by=by, label=month_label)
    if not optimized:
        reports[AVERAGE_SPEED] = hour_speeds(hm, by=by)
    reports[AVERAGE_TIPS] = borough_tips(do, zones, lookup=optimized, by=by)
    return reports


def to_long_form(reports: dict[str, DataFrame], by: list[str] | tuple = ()) -> DataFrame:
    """Stack named reports as (report, key, metric, value) rows, values as doubles.

    The key is the report's first column as text (hours and month numbers in
    decimal); each further column becomes one metric.
    """
    by = list(by)
    frames = []
    for name, df in reports.items():
        cols = [c for c in df.columns if c not in by]
        key, metrics = cols[0], cols[1:]
        cast = df.select(*by, F.col(key).cast("string").alias("key"), *[F.col(m).cast("double").alias(m) for m in metrics])
        long = cast.unpivot([*by, "key"], metrics, "metric", "value")
        frames.append(long.select(*by, F.lit(name).alias("report"), "key", "metric", "value"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
