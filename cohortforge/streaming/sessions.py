"""Raw session rows maintained continuously from the event log read as a stream.

The session table itself is the state: each micro-batch adds up its own
events and merges them into the days that they belong to.  So a row that
arrives any time later still updates its group, no group is ever dropped, and
the stream holds nothing in memory between batches, however long it runs.

Counts must not be added twice when a batch is repeated after a failure.  A
batch therefore first writes the merged days to a folder of its own and then
replaces them in the table.  If that folder is complete when the batch runs
again, its days are put in place once more instead of being merged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.operators.sessions import (
    GROUP_KEYS,
    RAW_SESSION_SCHEMA,
    SESSION_ID_PARAM,
    event_param_int,
    merged_measures,
    project_event_fields,
    session_measures,
)
from cohortforge.sources import snapshots
from cohortforge.sources.events import EVENTS_SCHEMA
from cohortforge.sources.sinks import read_by_day, write_by_day


def merge_sessions(events: DataFrame, table_path: str, merged_path: str) -> None:
    """Add flat `events` to the day-partitioned session table, once for each `merged_path`."""
    spark = events.sparkSession
    if not snapshots.exists(spark, f"{merged_path}/_SUCCESS"):
        # Written first: the table is read before its days are replaced, and the batch is read only once.
        added_path = f"{merged_path}-added"
        events.groupBy(*GROUP_KEYS).agg(*session_measures()).write.mode("overwrite").parquet(added_path)
        added = rows = spark.read.schema(RAW_SESSION_SCHEMA).parquet(added_path)
        if snapshots.exists(spark, table_path):
            stored = read_by_day(spark, table_path, RAW_SESSION_SCHEMA)
            days = added.select(F.col("event_date").alias("day")).distinct()
            rows = added.unionByName(stored.join(F.broadcast(days), F.col("event_date").eqNullSafe(F.col("day")), "left_semi"))
        rows.groupBy(*GROUP_KEYS).agg(*merged_measures()).write.mode("overwrite").parquet(merged_path)
    write_by_day(spark.read.schema(RAW_SESSION_SCHEMA).parquet(merged_path), table_path)


def stream_event_sessions(
    spark: SparkSession,
    events_dir: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process all events available now, then return the raw session table.

    `events_dir` is a folder that receives event files (or one file, which
    is then watched in its folder by name).  Call again when new event files
    have landed: the checkpoint makes the query resume after the last
    completed batch.  A table and its checkpoint belong together: a new
    checkpoint needs a new table, or events would count twice.  Batches that are
    done have their merged days deleted, all but the last one of each call.
    """
    progress = f"{checkpoint_path}/progress"
    if snapshots.exists(spark, table_path) and not snapshots.exists(spark, progress):
        raise ValueError(f"{table_path} exists, but {checkpoint_path} doesn't say which events it holds")
    reader = spark.readStream.schema(EVENTS_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = events_dir.rstrip("/")
    if snapshots.is_file(spark, source):
        source, name = source.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    session_id = event_param_int(F.col("event_params"), SESSION_ID_PARAM).alias("session_id")
    events = project_event_fields(reader.parquet(source), session_id)
    written: list[str] = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        # A batch starts once the one before is recorded as done.
        while written:
            snapshots.delete(spark, written.pop())
        merged_path = f"{checkpoint_path}/merged/batch-{batch_id}"
        if not snapshots.exists(spark, merged_path):
            written.extend([merged_path, f"{merged_path}-added"])
        merge_sessions(batch, table_path, merged_path)

    query = (
        events.writeStream.option("checkpointLocation", progress)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not snapshots.exists(spark, table_path):
        return spark.createDataFrame([], RAW_SESSION_SCHEMA)
    return read_by_day(spark, table_path, RAW_SESSION_SCHEMA)
