"""The zone flow graph: nodes are location ids, edges are trips between them.

Edges are aggregated from trips first (one row per zone pair), so the
iterative algorithms below run on a graph whose size is bounded by the id
domain, not by the trip count. Every iteration is a join plus an
aggregation; lineage is cut with reliable checkpoints to the session's
checkpoint folder so that a lost executor never forces a replay of all
iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.operators.zones import checked_broadcast
from tripkit.session import release, store


def weighted_edges(trips: DataFrame, src: str, dst: str) -> DataFrame:
    """(src, dst, w): trips per ordered zone pair, self-loops included."""
    return trips.groupBy(F.col(src).cast("long").alias("src"), F.col(dst).cast("long").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )


def graph_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-13, max_iter: int = 500, check_every: int = 25) -> DataFrame:
    """Weighted PageRank with dangling mass spread uniformly; ranks sum to 1.

    The ranks are the fixed point of
    r(v) = (1 - d)/N + d * (sum_u r(u) w(u,v)/W(u) + sum_{u dangling} r(u)/N).
    That vector is proportional to the fixed point of the same recursion
    without the dangling term, s = (1 - d)/N + d * P s, so the iteration runs
    on ``s`` (one broadcast join and one aggregation per step, no global
    term) and the result is normalized once at the end. Iteration stops when
    the L1 change of ``s`` over one step falls below ``tol`` (checked every
    ``check_every`` steps, where lineage is also cut by storing the vector).
    At each check the geometric tail of the remaining error is extrapolated
    from the observed per-step contraction, which removes most of the slow
    mode; the stopping rule itself is unchanged. Ranks that have not settled
    after ``max_iter`` steps are an error. A graph without nodes has no ranks.
    """
    nodes, nodes_path = store(graph_nodes(edges), "nodes")
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("r"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    links = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))
    # A zero-weight link from every node to itself makes every node appear in
    # each step's aggregation, including nodes without incoming trips.
    keep = nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("p"))
    links, links_path = store(links.unionByName(keep), "links")
    base, d = (1 - damping) / n, damping

    def step(r: DataFrame) -> DataFrame:
        contrib = links.join(r.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("r") * F.col("p")).alias("c")
        )
        return contrib.select("id", (F.lit(base) + F.lit(d) * F.col("c")).alias("r"))

    spark = edges.sparkSession
    ranks = nodes.select("id", F.lit(1.0 / n).alias("r"))
    kept: list[str] = []
    done, last_change = 0, None
    while done < max_iter:
        for _ in range(check_every - 1):
            ranks = step(ranks)
        prev, prev_path = store(ranks, "ranks")
        ranks, ranks_path = store(step(prev), "ranks")
        for path in kept:
            release(spark, path)
        kept = [prev_path, ranks_path]
        done += check_every
        change = ranks.join(prev.withColumnRenamed("r", "r0"), "id").agg(F.sum(F.abs(F.col("r") - F.col("r0")))).first()[0]
        if change is None or change < tol:
            break
        if last_change:
            # The error shrinks by a steady factor per step once one mode dominates;
            # estimate it and extrapolate the geometric tail (the stopping rule
            # above still requires one plain step to change less than tol).
            rate = (change / last_change) ** (1.0 / check_every)
            if 0.0 < rate < 0.999:
                jump = rate / (1.0 - rate)
                extrapolated = ranks.join(prev.withColumnRenamed("r", "r0"), "id").select(
                    "id", (F.col("r") + F.lit(jump) * (F.col("r") - F.col("r0"))).alias("r")
                )
                ranks, extra_path = store(extrapolated, "ranks")
                kept.append(extra_path)
        last_change = change
    else:
        raise RuntimeError(f"ranks have not settled after {done} steps: they still change by {change}")
    total = ranks.agg(F.sum("r")).first()[0]
    result, _ = store(ranks.select("id", (F.col("r") / F.lit(total)).alias("r")), "pagerank")
    for path in [*kept, nodes_path, links_path]:
        release(spark, path)
    return result


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component): component is the smallest id reachable ignoring direction.

    Min-label propagation: each round, every node takes the least label
    among itself and its neighbours; stops when no label changes.
    """
    spark = edges.sparkSession
    undirected, undirected_path = store(
        edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(), "undirected"
    )
    labels, labels_path = store(graph_nodes(edges).select("id", F.col("id").alias("component")), "labels")
    while True:
        offered = undirected.join(labels.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.min("component").alias("offer")
        )
        updated, updated_path = store(
            labels.join(offered, "id", "left").select(
                "id", F.least(F.col("component"), F.coalesce(F.col("offer"), F.col("component"))).alias("component")
            ),
            "labels",
        )
        changed = updated.join(labels.withColumnRenamed("component", "old"), "id").where(F.col("component") != F.col("old")).count()
        release(spark, labels_path)
        labels, labels_path = updated, updated_path
        if changed == 0:
            break
    release(spark, undirected_path)
    return labels


def hop_distances(edges: DataFrame, source: int) -> DataFrame:
    """(id, hops): fewest directed links from ``source``; unreachable ids are absent.

    Breadth-first search by frontier: each round follows the links out of
    the newest frontier to ids not yet reached.
    """
    links = store(edges.select("src", "dst").distinct(), "links")[0]
    spark = edges.sparkSession
    reached = spark.createDataFrame([(int(source), 0)], "id long, hops int")
    frontier = reached
    for depth in count(1):
        nxt, _ = store(
            links.join(checked_broadcast(frontier.select(F.col("id").alias("src"))), "src")
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(reached, "id", "left_anti")
            .select("id", F.lit(depth).alias("hops")),
            "frontier",
        )
        if nxt.isEmpty():
            break
        reached, _ = store(reached.unionByName(nxt), "reached")
        frontier = nxt
    return reached
