"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.session import materialize


def _towards_smallest(links: DataFrame) -> DataFrame:
    """One contraction: every node is moved closer to the smallest node it can reach.

    First each node hands its larger neighbours to its smallest neighbour,
    then each node hands its smaller neighbours to the smallest of them. Both
    steps keep the components as they are.
    """
    both = links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    larger = (
        both.join(least, "node")
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
        .distinct()
    )
    least = larger.groupBy("node").agg(F.min("other").alias("least"))
    handed = larger.join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    own = least.select(F.col("node").alias("high"), F.col("least").alias("low"))
    return handed.where("high != low").unionAll(own).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``(node, component)``.

    ``links`` has two columns of one orderable type, in any direction and with
    any repeats; links with a null end are ignored. Nodes without a link to
    another node, and the smallest node of each component, have no row. The
    steps needed grow with the logarithm of the longest path, and each is
    stored, so a lost executor costs one step.
    """
    a, b = (F.col(name) for name in links.columns)
    current = materialize(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    while True:
        several = current.groupBy("high").count().where("count > 1").select("high")
        inner = current.join(current.select(F.col("high").alias("low")), "low", "left_semi").select("high")
        if several.unionAll(inner).isEmpty():
            return current.toDF("node", "component")
        current = materialize(_towards_smallest(current), "links")
