"""Stored schemas of many Parquet files, read from their footers in one Spark job.

A folder that gathers files for years holds more of them than the driver
should open one by one. The tasks read the footers and return each file's
layout; Spark then infers a schema once for each layout instead of each file.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import types as T

# Spark stores the schema it wrote under this key, and reads it back from there.
SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
FILES_PER_TASK = 50


def layout_of(path: str) -> str | None:
    """Names and types of a file's columns as text; None if this process can't open the file."""
    try:
        store, inner = pafs.FileSystem.from_uri(path.replace("file:/", "file:///") if path.startswith("file:/") and not path.startswith("file://") else path)
        with store.open_input_file(inner) as file:
            footer = pq.read_metadata(file)
    except (OSError, ValueError, ImportError, NotImplementedError):
        return None
    columns = [footer.schema.column(i) for i in range(footer.num_columns)]
    stored = (footer.metadata or {}).get(SPARK_SCHEMA_KEY, b"").decode()
    return json.dumps([stored, *([c.path, c.physical_type, str(c.logical_type), c.converted_type] for c in columns)])


def stored_schemas(spark: SparkSession, files: list[str], driver_threads: int = 16) -> list[tuple[T.StructType, list[str]]]:
    """The distinct stored schemas of ``files``, each with the files that have it.

    Takes one job for all footers and one for each distinct layout. Files in a
    store that the tasks can't open by themselves, or that aren't readable at
    all, are left to Spark's own reader, one job each; its error names the file.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"path": batch.column("path"), "layout": pa.array(map(layout_of, batch.column("path").to_pylist()), pa.string())})

    paths = spark.createDataFrame([(f,) for f in files], "path string").repartition(-(-len(files) // FILES_PER_TASK))
    alike: dict[str, list[str]] = {}
    for row in sorted(paths.mapInArrow(read, "path string, layout string").collect()):
        alike.setdefault(row["layout"] or row["path"], []).append(row["path"])
    with ThreadPoolExecutor(max_workers=driver_threads) as pool:
        schemas = list(pool.map(lambda group: spark.read.parquet(group[0]).schema, alike.values()))
    merged: dict[str, tuple[T.StructType, list[str]]] = {}
    for schema, group in zip(schemas, alike.values()):
        merged.setdefault(schema.json(), (schema, []))[1].extend(group)
    return list(merged.values())
