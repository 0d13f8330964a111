"""Ingestion jobs: nested events to a day-partitioned raw session table.

Every raw session row belongs to exactly one `event_date` shard (the day is
part of the grouping key, and a late row goes by its own shard), so days
can be processed independently and in any order.  Writes use dynamic
partition overwrite: reprocessing a day replaces that day and never
appends it twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortforge.operators.sessions import RAW_SESSION_SCHEMA, flatten_sessions
from cohortforge.runtime import checkpointed
from cohortforge.sources import snapshots
from cohortforge.sources.events import event_files, scan_event_files, scan_events_date_range
from cohortforge.sources.sinks import read_by_day, replace_by_day, write_by_day

WEEK = 7
_COMMITS = "committed_versions"
_COMMIT_SCHEMA = T.StructType([T.StructField("event_date", T.StringType()), T.StructField("version", T.LongType())])
_SHARDS = "shards"
_SHARD_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("event_date", T.StringType()),
    ]
)


def read_raw_sessions(spark: SparkSession, path: str) -> DataFrame:
    return read_by_day(spark, path, RAW_SESSION_SCHEMA)


def ingest_event_sessions(
    spark: SparkSession, events_path: str, table_path: str, lo: str | None = None, hi: str | None = None
) -> DataFrame:
    """Flatten the events of days [lo, hi] (default: all) into the raw table.

    The day filter is applied at the scan (partition or row-group pruning).
    All days of the range are replaced, including those that no longer have
    events; without bounds that is the whole table.  Returns the raw table as
    stored.
    """
    raw = flatten_sessions(scan_events_date_range(spark, events_path, lo, hi))
    if lo is None and hi is None:
        replace_by_day(raw, table_path)
        return read_raw_sessions(spark, table_path)
    if snapshots.exists(spark, table_path):
        raw = checkpointed(raw, "ingested_days")
        stored, day = read_raw_sessions(spark, table_path), F.col("event_date")
        inside = F.lit(True) if lo is None else day >= lo
        inside = F.coalesce(inside if hi is None else inside & (day <= hi), F.lit(False))
        emptied = stored.where(inside).select("event_date").distinct().join(raw, "event_date", "left_anti")
        if not emptied.isEmpty():
            # Writing by day can't remove a day; this rare case rewrites the table.
            replace_by_day(checkpointed(stored.where(~inside).unionByName(raw), "kept_days"), table_path)
            return read_raw_sessions(spark, table_path)
    write_by_day(raw, table_path)
    return read_raw_sessions(spark, table_path)


def _committed_versions(spark: SparkSession, state_path: str) -> dict[str | None, int]:
    committed = snapshots.read_latest_snapshot(spark, f"{state_path}/{_COMMITS}", _COMMIT_SCHEMA)
    return {} if committed is None else dict(committed.collect())


def committed_days(spark: SparkSession, state_path: str) -> set[str]:
    """Days whose rows are fully written, by the job's latest commit."""
    return set(_committed_versions(spark, state_path))


def _shards(spark: SparkSession, events_path: str, state_path: str) -> DataFrame:
    """(file, size, modified, event_date) of the log as it is now.

    Only files that are new or have changed since the last call are opened, and
    of those only the days are read.
    """
    root = f"{state_path}/{_SHARDS}"
    version = ["file", "size", "modified"]
    now = event_files(spark, events_path)
    known = snapshots.read_latest_snapshot(spark, root, _SHARD_SCHEMA)
    if known is None:
        fresh, opened = now, None
    else:
        fresh = now.join(known, version, "left_anti")
        opened = [r["file"] for r in fresh.select("file").collect()]
    shards = [] if known is None else [known.join(now, version, "left_semi")]
    if opened != []:
        days = scan_event_files(spark, events_path, opened).select(F.col("_file").alias("file"), "event_date").distinct()
        shards.append(fresh.join(days, "file").select(*_SHARD_SCHEMA.fieldNames()))
    written = snapshots.write_snapshot(reduce(DataFrame.unionByName, shards), root)
    return spark.read.schema(_SHARD_SCHEMA).parquet(written)


def incremental_event_ingest(
    spark: SparkSession,
    events_path: str,
    table_path: str,
    state_path: str,
    days_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Bring the raw table up to date with the event log.

    A day is pending if the files that hold its events are not those, in name,
    size and time, that it was last built from; so rows that are added to an old
    day are found.  Pending days are rebuilt from the files that hold them, in
    batches: each is flattened, written by day (replacing those days), and only
    then committed in `state_path`.  A run that stops midway resumes with the
    first uncommitted day, and a day that was written but not committed is
    simply rewritten.  Days that the log no longer has leave the table.

    By default a batch has a week's days if each file holds one day, else all
    pending days, so that no file is read twice.  `max_batches` bounds the work
    of one run.  Returns the raw table as stored.
    """
    shards = _shards(spark, events_path, state_path)
    file = F.xxhash64("file", "size", F.unix_micros("modified"))
    # One short row a day, bounded by the span of the log.
    current = dict(shards.groupBy("event_date").agg(F.bit_xor(file).alias("version")).collect())
    done = _committed_versions(spark, state_path)
    pending = sorted((d for d, v in current.items() if done.get(d) != v), key=lambda d: (d is None, d or ""))
    if days_per_batch is None:
        mixed = not shards.groupBy("file").count().where("count > 1").isEmpty()
        days_per_batch = max(1, len(pending)) if mixed else WEEK
    batches = [pending[i : i + days_per_batch] for i in range(0, len(pending), days_per_batch)]
    whole = len(pending) == len(current)

    def commit() -> None:
        rows = spark.createDataFrame(list(done.items()), _COMMIT_SCHEMA).coalesce(1)
        snapshots.write_snapshot(rows, f"{state_path}/{_COMMITS}")

    for batch in batches[:max_batches]:
        named = F.col("event_date").isin([d for d in batch if d is not None])
        inside = F.coalesce(named, F.lit(True)) if None in batch else named
        files = None if whole and len(batches) == 1 else [r["file"] for r in shards.where(inside).select("file").distinct().collect()]
        write_by_day(flatten_sessions(scan_event_files(spark, events_path, files).where(inside)), table_path)
        done |= {d: current[d] for d in batch}
        commit()
    if not snapshots.exists(spark, table_path):
        return spark.createDataFrame([], RAW_SESSION_SCHEMA)
    gone = [d for d in done if d not in current]
    if gone:
        # Writing by day can't remove a day; this rare case rewrites the table.
        kept = spark.createDataFrame([(d,) for d in done if d in current], "day string")
        stored = read_raw_sessions(spark, table_path)
        stored = stored.join(F.broadcast(kept), stored["event_date"].eqNullSafe(kept["day"]), "left_semi")
        replace_by_day(checkpointed(stored, "kept_days"), table_path)
        done = {d: v for d, v in done.items() if d in current}
        commit()
    return read_raw_sessions(spark, table_path)
