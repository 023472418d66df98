"""Exactly-once result tables for ``foreachBatch`` sinks.

A ``VersionedTable`` keeps a small result table as numbered versions
``<path>/v=<batch id>``. Batch N reads the latest committed version below N,
merges its rows into it, and writes version N with an overwrite. A batch
replayed after a restart therefore recomputes the same version from the
same predecessor, so no batch is ever applied twice, and readers always see
a complete version. Only the version of the running batch and the one before
it can still be needed, so a run removes its own older versions; each finished
run leaves at most two. It suits result tables whose size is bounded by their
keys (hours, dates, windows per borough), not by the trip count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.sources import fs


class VersionedTable:
    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._written: list[str] = []

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The latest committed version (optionally the latest below ``before``)."""
        if not fs.exists(spark, self.path):
            return None
        versions = [(int(e.name[2:]), e.path) for e in fs.list_children(spark, self.path) if e.is_dir and e.name.startswith("v=")]
        for number, path in sorted(versions, reverse=True):
            if (before is None or number < before) and fs.exists(spark, f"{path}/_SUCCESS"):
                return spark.read.parquet(path)
        return None

    def write_version(self, df: DataFrame, batch_id: int) -> None:
        path = f"{self.path}/v={batch_id:012d}"
        df.write.mode("overwrite").parquet(path)
        *old, path = sorted({*self._written, path})
        for version in old[:-1]:
            fs.remove(df.sparkSession, version)
        self._written = [*old[-1:], path]

    def replace_all(self):
        """foreachBatch function for complete output: each batch is the whole table."""

        def apply(batch: DataFrame, batch_id: int) -> None:
            self.write_version(batch, batch_id)

        return apply

    def upsert(self, keys: list[str]):
        """foreachBatch function for update output: batch rows replace rows with equal keys."""

        def apply(batch: DataFrame, batch_id: int) -> None:
            # The batch is read twice below; computing it once keeps a stateful
            # micro-batch from being re-executed against its state store.
            batch.persist()
            try:
                batch.count()
                prev = self.latest(batch.sparkSession, before=batch_id)
                merged = batch if prev is None else prev.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
                self.write_version(merged, batch_id)
            finally:
                batch.unpersist()

        return apply

    def add(self, keys: list[str], measures: list[str], prepare=None):
        """foreachBatch function that adds each batch's measures into the table by key."""

        def apply(batch: DataFrame, batch_id: int) -> None:
            delta = prepare(batch) if prepare else batch
            prev = self.latest(batch.sparkSession, before=batch_id)
            if prev is None:
                merged = delta
            else:
                both = prev.alias("p").join(delta.alias("d"), keys, "full_outer")
                merged = both.select(
                    *keys,
                    *[
                        (F.coalesce(F.col(f"p.{m}"), F.lit(0)) + F.coalesce(F.col(f"d.{m}"), F.lit(0))).alias(m)
                        for m in measures
                    ],
                )
            self.write_version(merged, batch_id)

        return apply


class BatchPartitionedTable:
    """Append-only table written as ``<path>/batch=<id>``; a replayed batch overwrites its own folder."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def append(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id:012d}")

    def read(self, spark: SparkSession, schema) -> DataFrame:
        """All committed batches (folders with a success marker); a half-written batch is skipped."""
        committed = []
        if fs.exists(spark, self.path):
            committed = [
                e.path
                for e in fs.list_children(spark, self.path)
                if e.is_dir and e.name.startswith("batch=") and fs.exists(spark, f"{e.path}/_SUCCESS")
            ]
        if not committed:
            return spark.createDataFrame([], schema)
        return spark.read.option("basePath", self.path).parquet(*committed).drop("batch")
