"""Reconciling two sets of report cells aligned on their keys.

Cells are in long form (group columns, key, value). Rows align on the key
exactly as stored, which works for tables of any size and exposes keys that
only one side has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def compare_cells(
    baseline: DataFrame,
    candidate: DataFrame,
    group: list[str],
    key: str = "key",
    value: str = "value",
) -> DataFrame:
    """Per group: keys on one side only, exact agreement and mean percent deviation.

    ``exact_match`` holds when no key is one-sided and every shared key has
    equal values (null equals null, NaN equals NaN). ``avg_pct_deviation``
    is the mean of ``|b - c| / |b| * 100`` over shared keys whose values are
    both finite with ``b != 0``; NULL when there is none.
    """
    cols = [*group, key]
    b = baseline.select(*cols, F.col(value).alias("__b"), F.lit(True).alias("__in_b"))
    c = candidate.select(*cols, F.col(value).alias("__c"), F.lit(True).alias("__in_c"))
    j = b.join(c, on=cols, how="full_outer")
    both = F.col("__in_b").isNotNull() & F.col("__in_c").isNotNull()
    bv, cv = F.col("__b"), F.col("__c")
    deviation = F.when(both & _finite(bv) & _finite(cv) & (bv != 0), F.abs(bv - cv) / F.abs(bv) * 100.0)
    per_group = j.groupBy(*group).agg(
        F.count(F.when(F.col("__in_c").isNull(), 1)).alias("only_baseline"),
        F.count(F.when(F.col("__in_b").isNull(), 1)).alias("only_candidate"),
        F.count(F.when(both & ~bv.eqNullSafe(cv), 1)).alias("__unequal"),
        F.avg(deviation).alias("avg_pct_deviation"),
    )
    return per_group.select(
        *group,
        "only_baseline",
        "only_candidate",
        ((F.col("only_baseline") == 0) & (F.col("only_candidate") == 0) & (F.col("__unequal") == 0)).alias("exact_match"),
        "avg_pct_deviation",
    )


def compare_exact(baseline: DataFrame, candidate: DataFrame) -> DataFrame:
    """Exact multiset equality of two tables of one schema, with no float tolerance."""
    if baseline.schema.simpleString() != candidate.schema.simpleString():
        raise ValueError("tables differ in schema")
    only_b = baseline.exceptAll(candidate).agg(F.count(F.lit(1)).alias("only_baseline"))
    only_c = candidate.exceptAll(baseline).agg(F.count(F.lit(1)).alias("only_candidate"))
    return only_b.select(
        "only_baseline",
        only_c.select("only_candidate").scalar().alias("only_candidate"),
    ).select("*", ((F.col("only_baseline") == 0) & (F.col("only_candidate") == 0)).alias("exact_match"))


def percent_deviation(baseline: DataFrame, candidate: DataFrame, keys: list[str]) -> DataFrame:
    """Per numeric non-key column: mean ``|b - c| / |b| * 100`` over rows with ``b != 0``.

    Rows align on ``keys`` with null-safe equality; a column whose baseline
    is zero everywhere is left out.
    """
    measures = [
        f.name
        for f in baseline.schema.fields
        if f.name not in keys and f.dataType.typeName() in ("double", "float", "long", "integer", "decimal")
    ]
    cond = [baseline[k].eqNullSafe(candidate[k]) for k in keys]
    j = baseline.alias("b").join(candidate.alias("c"), on=cond, how="inner")
    out = j.select(
        *[
            F.avg(
                F.when(
                    F.col(f"b.{m}") != 0,
                    F.abs(F.col(f"b.{m}").cast("double") - F.col(f"c.{m}").cast("double")) / F.abs(F.col(f"b.{m}").cast("double")) * 100.0,
                )
            ).alias(m)
            for m in measures
        ]
    )
    long = out.unpivot([], measures, "column", "avg_pct_deviation")
    return long.where(F.col("avg_pct_deviation").isNotNull())


def reconcile_reports(standard: dict[str, DataFrame], optimized: dict[str, DataFrame]) -> DataFrame:
    """Standard against optimized report set, per standard report and metric.

    Both sets go to long form; the optimized fused hourly report is split
    into its trips and speed cells, which then align with reports 2 and 4.
    """
    from tripkit.operators.reports import to_long_form
    from tripkit.operators.saved_runs import split_fused_cells

    return compare_cells(to_long_form(standard), split_fused_cells(to_long_form(optimized)), group=["report", "metric"])
