"""Approximate aggregates for inputs too large to sort or group exactly.

Each uses a mergeable summary so that tasks keep a small sketch per group
and only sketches cross the network: KLL quantile sketches for medians and
percentiles, HyperLogLog sketches for distinct counts, and frequent-items
sketches for heavy hitters. Sketches
are merged in two levels (per group and salt, then per group) so that a
group holding a large share of the rows is merged by many reducers, and
zone sketches are labeled with boroughs only after aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.operators.percentiles import salted_quantile_sketches
from tripkit.operators.zones import join_zones
from tripkit.schema import DO_ID, PU_ID, TIP


def distinct_pairs_per_borough(trips: DataFrame, zones: DataFrame, lg_config_k: int = 14, salts: int = 64) -> DataFrame:
    """Estimated distinct (pickup, drop-off) zone pairs per pickup borough.

    HLL sketches are built per pickup zone and salt (the salt follows the
    input partition, so a busy zone's sketches are merged by many reducers),
    unioned per zone, labeled with the zone's borough, and unioned per
    borough. With ``lg_config_k`` 14 the relative standard error is about 0.8%.
    """
    pair = F.xxhash64(F.col(PU_ID), F.col(DO_ID))
    salted = trips.groupBy(F.col(PU_ID).alias("zone_id"), (F.spark_partition_id() % salts).alias("__salt")).agg(
        F.hll_sketch_agg(pair, lg_config_k).alias("sketch")
    )
    per_zone = salted.groupBy("zone_id").agg(F.hll_union_agg("sketch").alias("sketch"))
    labeled = join_zones(per_zone, zones, "zone_id", lookup=True)
    merged = labeled.groupBy("borough").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("borough", F.hll_sketch_estimate("sketch").cast("long").alias("distinct_pairs"))


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, tracked: int = 10_000, salts: int = 64) -> DataFrame:
    """Values holding at least ``share`` of all rows, with their estimated counts, from one scan.

    Each task keeps a frequent-items sketch of at most ``tracked`` values;
    sketches are combined per salt and then once more. Counts are exact while
    there are fewer distinct values than that, and otherwise off by a few
    rows in ``tracked``. Nulls count as rows, but are not reported.
    """
    if not 2 / tracked <= share <= 1:
        raise ValueError("share must lie between 2 / tracked and 1")
    sketch = F.call_function("approx_top_k_accumulate", F.col(column), F.lit(tracked)).alias("sketch")
    combined = F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(tracked)).alias("sketch")
    salted = df.groupBy((F.spark_partition_id() % salts).alias("salt")).agg(sketch, F.count(F.lit(1)).alias("total"))
    # Grouped by a constant, because combining no sketch at all fails: an empty table gives no row.
    merged = salted.groupBy(F.lit("all")).agg(combined, F.sum("total").alias("total"))
    # At most 1 / share values can hold that share; twice as many leaves room for errors of the estimates.
    top = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / share)))
    found = merged.select("total", F.inline(top))
    return found.where(F.col("item").isNotNull() & (F.col("count") >= F.lit(share) * F.col("total"))).select(
        F.col("item").alias(column), F.col("count").alias("est_n")
    )


def median_tip_by_dropoff_borough(trips: DataFrame, zones: DataFrame, k: int = 2000) -> DataFrame:
    """Exact trip count and approximate median tip per drop-off borough (one label per id).

    Quantile sketches are built per drop-off zone (split by salt, see
    ``salted_quantile_sketches``), labeled with the zone's borough and merged
    per borough, so no trip is joined to the lookup and no reducer merges an
    unbounded number of sketches.
    """
    per_zone = salted_quantile_sketches(trips.select(F.col(DO_ID).alias("zone_id"), TIP), "zone_id", TIP, k)
    labeled = join_zones(per_zone, zones, "zone_id", label="destination_borough", lookup=True)
    merged = labeled.groupBy("destination_borough").agg(
        F.sum("n").alias("n_trips"), F.kll_merge_agg_double("sketch", k).alias("sketch")
    )
    return merged.select("destination_borough", "n_trips", F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median_tip"))


def sampled_counts_per_borough(trips: DataFrame, zones: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Pickups per borough estimated from a Bernoulli sample of trips (count / fraction)."""
    sample = trips.select(PU_ID).sample(withReplacement=False, fraction=fraction, seed=seed)
    per_zone = sample.groupBy(F.col(PU_ID).alias("zone_id")).agg(F.count(F.lit(1)).alias("n"))
    counts = join_zones(per_zone, zones, "zone_id", lookup=True).groupBy("borough").agg(F.sum("n").alias("n"))
    return counts.select("borough", (F.col("n") / F.lit(fraction)).alias("est_trips"))
