"""Thin access to the Hadoop FileSystem of the session, for any URI scheme.

Listing, renaming and removing files must go through Hadoop rather than the
local ``os`` module so that the same code serves local disk, HDFS and object
stores.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    name: str
    path: str
    is_dir: bool


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _conf(spark: SparkSession):
    return spark.sparkContext._jsc.hadoopConfiguration()


def hadoop_path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    p = hadoop_path(spark, path)
    return p, p.getFileSystem(_conf(spark))


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of a path (adds the default scheme)."""
    p, fs = _fs(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, directory: str) -> list[FileEntry]:
    """Direct children of a folder; raises FileNotFoundError if it is missing."""
    p, fs = _fs(spark, directory)
    if not fs.exists(p):
        raise FileNotFoundError(f"no such folder: {directory}")
    entries = []
    for status in fs.listStatus(p):
        child = status.getPath()
        entries.append(FileEntry(child.getName(), child.toString(), bool(status.isDirectory())))
    return sorted(entries, key=lambda e: e.name)


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or folder (recursively). Callers pass only paths they created."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def rename_replacing(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, replacing an existing target file.

    Uses Hadoop's FileContext rename with the OVERWRITE option. Stores that
    only offer the older FileSystem interface get a plain rename after the old
    target is gone. The checksum file that follows on local disk is removed.
    Raises if the filesystem refuses.
    """
    jvm = _jvm(spark)
    src, dst = hadoop_path(spark, source), hadoop_path(spark, target)
    fs = dst.getFileSystem(_conf(spark))
    try:
        fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), _conf(spark))
    except Py4JJavaError as error:
        if "UnsupportedFileSystemException" not in str(error.java_exception):
            raise
        fs.delete(dst, False)
        if not fs.rename(src, dst):
            raise OSError(f"can't move {source} to {target}") from error
        return
    rename_enum = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    fc.rename(src, dst, options)
    checksum = jvm.org.apache.hadoop.fs.Path(dst.getParent(), f".{dst.getName()}.crc")
    if fs.exists(checksum):
        fs.delete(checksum, False)


def publish(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target`` in one step, unless another run has put a file there meanwhile."""
    p, fs = _fs(spark, target)
    if not fs.rename(hadoop_path(spark, source), p) and not fs.exists(p):
        raise OSError(f"can't move {source} to {target}")


def set_modified(spark: SparkSession, path: str, when_ms: int) -> None:
    """Set a file's modification time, by which file streams order their input."""
    p, fs = _fs(spark, path)
    fs.setTimes(p, when_ms, -1)


def make_dirs(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, path)
    fs.mkdirs(p)
