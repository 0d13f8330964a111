"""Where intermediate tables and checkpoints live.

Jobs that cut lineage or write intermediate tables use the shared folder
named by the session's `spark.checkpoint.dir`.  On a local master with no
such setting a private temporary folder is created for the session; on a
cluster the setting is required, because a machine-local folder would not
be visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_PACKAGE_FOLDER = "cohortforge"


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    # The setting is fixed once the session starts; the context's checkpoint
    # folder is the one place that can still be chosen.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortforge-checkpoints-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run's intermediate table."""
    return f"{checkpoint_root(spark)}/{_PACKAGE_FOLDER}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df, name: str = "stage"):
    """Write `df` once as a Parquet table in the shared folder and read it back.

    Like a reliable checkpoint this cuts lineage, survives lost executors
    and pins nondeterministic columns, but the input is computed once (an
    eager `checkpoint()` computes it twice: to count it and to save it), the
    copy is columnar and compressed, and later reads prune its columns.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
