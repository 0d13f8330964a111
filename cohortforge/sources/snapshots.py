"""Versioned table snapshots and small commit markers on a Hadoop file system.

A snapshot is written into a new folder; it becomes visible only once the
write has finished (Spark's `_SUCCESS` marker), so readers never see a
half-written table and a failed write leaves the previous version intact.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "v-"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hpath.getFileSystem(conf), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself in this run."""
    fs, hpath, _ = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path` (empty when it is absent)."""
    fs, hpath, _ = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def completed_versions(spark: SparkSession, root: str) -> list[str]:
    names = [n for n in list_children(spark, root) if n.startswith(_VERSION_PREFIX)]
    return [n for n in names if exists(spark, f"{root}/{n}/_SUCCESS")]


def write_snapshot(df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Write `df` as the newest version under `root`; returns its folder."""
    name = f"{_VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/{name}"
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def read_latest_snapshot(spark: SparkSession, root: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    versions = completed_versions(spark, root)
    if not versions:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{root}/{versions[-1]}")
