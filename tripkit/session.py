"""Session settings and shared scratch folders.

Jobs that cut lineage or publish intermediate tables write under the
session's checkpoint folder (``spark.checkpoint.dir``), which a cluster sets
to shared storage. Only a local session without that setting gets a private
folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (such as the rows seen by exact de-duplication) can outgrow
    # executor memory; RocksDB keeps it on local disk with memory as a cache.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(app_name: str = "tripkit", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Session with the settings the jobs assume: UTC clock and adaptive execution."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def small_batches(spark: SparkSession) -> None:
    """From now on, hand rows to Python in batches of about 2 MB, unless the session has a size of its own.

    By default a batch holds up to 10,000 rows. Of long texts these are tens of
    megabytes, which each task holds several times over, in Spark and in Python.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "2m")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if the setting is absent.

    A cluster names it in ``spark.checkpoint.dir``; a local session without
    it gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripkit-checkpoints-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the checkpoint folder, unique per call."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, label: str = "stage") -> tuple[DataFrame, str]:
    """Like ``materialize``, also returning the folder so the caller can release it."""
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def release(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``store`` created in this run, once nothing reads it."""
    from tripkit.sources import fs

    fs.remove(spark, path)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Compute ``df`` once, store it as Parquet under the checkpoint folder, return the stored copy.

    This cuts lineage like a reliable checkpoint (a lost executor never
    forces recomputation from the raw inputs) but runs the plan only once,
    whereas ``DataFrame.checkpoint`` computes an uncached plan twice.
    """
    return store(df, label)[0]
