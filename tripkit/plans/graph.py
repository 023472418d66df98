"""Jobs on the zone flow graph built from trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators import graph
from tripkit.plans import tables
from tripkit.session import materialize
from tripkit.schema import DO_ID, PU_ID


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(graph.weighted_edges(tables.trips(spark, tables_dir), PU_ID, DO_ID), "edges")


def zone_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of zones, weighted by trip counts between them."""
    return graph.pagerank(_edges(spark, tables_dir)).select(F.col("id").alias("location_id"), F.col("r").alias("rank"))


def zone_flow_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the undirected trip graph, named by their smallest id."""
    labels = graph.connected_components(_edges(spark, tables_dir))
    return labels.select(F.col("id").alias("location_id"), "component")


ZONE_FLOW_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT PULocationID AS a, DOLocationID AS b FROM yellow_trips
                     UNION SELECT DOLocationID, PULocationID FROM yellow_trips),
n AS (SELECT a AS id FROM e UNION SELECT b FROM e),
r(id, other) AS (SELECT id, id FROM n UNION SELECT r.id, e.b FROM r JOIN e ON e.a = r.other)
SELECT id AS location_id, min(other) AS component FROM r GROUP BY 1
"""


def hub_hop_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest trip hops from the busiest pickup zone to every reachable zone."""
    edges = _edges(spark, tables_dir)
    pickups = edges.groupBy("src").agg(F.sum("w").alias("n"))
    hub = pickups.orderBy(F.col("n").desc(), F.col("src").asc()).first()
    if hub is None:
        return spark.createDataFrame([], "location_id long, hops int")
    return graph.hop_distances(edges, hub["src"]).select(F.col("id").alias("location_id"), F.col("hops").cast("int"))


HUB_HOP_DISTANCE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT PULocationID AS s, DOLocationID AS d FROM yellow_trips),
src AS (SELECT PULocationID AS id FROM yellow_trips GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
bfs(id, hops) AS (SELECT id, 0 FROM src
                  UNION SELECT e.d, bfs.hops + 1 FROM bfs JOIN e ON e.s = bfs.id WHERE bfs.hops < 64)
SELECT id AS location_id, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY 1
"""
