"""Ingestion jobs: resumable day batches, rerun safety, streaming upserts, round trips."""

import pytest
from pyspark.sql import functions as F

from cohortforge.operators.sessions import RAW_SESSION_SCHEMA, flatten_sessions
from cohortforge.plans import ingest
from cohortforge.plans.experiments import build_clean_sessions
from cohortforge.runtime import checkpointed, scratch_path
from cohortforge.sources.events import scan_events
from cohortforge.sources.sinks import as_text, read_sessions_csv, replace_by_day, write_sessions_csv
from cohortforge.sources.tables import read_session_extracts
from cohortforge.sources import snapshots
from cohortforge.streaming import sessions as streaming
from cohortforge.streaming.sessions import stream_event_sessions
from compare import diff


def _rows(df):
    return [tuple(r) for r in df.select(*RAW_SESSION_SCHEMA.fieldNames()).collect()]


@pytest.fixture(scope="module")
def events_path(odd_dir):
    return f"{odd_dir}/ga_events.parquet"


@pytest.fixture(scope="module")
def expected(spark, events_path):
    return _rows(flatten_sessions(scan_events(spark, events_path)))


def test_incremental_stop_and_resume(spark, events_path, expected):
    root = scratch_path(spark, "test_incremental")
    table, state = f"{root}/raw", f"{root}/state"
    partial = ingest.incremental_event_ingest(spark, events_path, table, state, days_per_batch=10, max_batches=2)
    assert 0 < partial.count() < len(expected)
    assert len(ingest.committed_days(spark, state)) == 20
    done = ingest.incremental_event_ingest(spark, events_path, table, state, days_per_batch=10)
    assert diff(_rows(done), expected) == ""
    again = ingest.incremental_event_ingest(spark, events_path, table, state, days_per_batch=10)
    assert again.count() == len(expected)


@pytest.mark.parametrize("partitioned", [False, True])
def test_changed_shards_are_read_again_and_others_are_not(spark, events_path, partitioned):
    root = scratch_path(spark, "test changed+shards")
    log, table, state = f"{root}/events", f"{root}/raw", f"{root}/state"
    days = ["20251101", "20251102", "20251103", "20251104"]
    events = scan_events(spark, events_path).where(F.col("event_date").isin(days))

    def add(rows):
        writer = rows.repartition("event_date").write.mode("append")
        (writer.partitionBy("event_date") if partitioned else writer).parquet(log)

    def run():
        return _rows(ingest.incremental_event_ingest(spark, log, table, state))

    add(events.where("event_date < '20251104'"))
    assert diff(run(), _rows(flatten_sessions(events.where("event_date < '20251104'")))) == ""
    # A row that arrives late for a committed day, and a new day.
    late = events.where("event_date = '20251102'").limit(1)
    add(late.unionByName(events.where("event_date = '20251104'")))
    # Days that have not changed keep their stored rows, so a mark on them survives.
    marked = ingest.read_raw_sessions(spark, table).withColumn("event_count", F.expr("if(event_date = '20251101', -1L, event_count)"))
    replace_by_day(checkpointed(marked, "marked"), table)
    expected = flatten_sessions(scan_events(spark, log)).withColumn("event_count", F.expr("if(event_date = '20251101', -1L, event_count)"))
    for _ in range(2):
        assert diff(run(), _rows(expected)) == ""
    assert ingest.committed_days(spark, state) == set(days)


def test_days_that_left_the_log_leave_the_table(spark, events_path):
    root = scratch_path(spark, "test_gone")
    log, table, state = f"{root}/events", f"{root}/raw", f"{root}/state"
    events = scan_events(spark, events_path)
    for days in (["20251101", "20251102"], ["20251102"]):
        events.where(F.col("event_date").isin(days)).write.mode("overwrite").parquet(log)
        ingest.incremental_event_ingest(spark, log, table, state)
        stored = ingest.read_raw_sessions(spark, table).select("event_date").distinct().collect()
        assert {r.event_date for r in stored} == set(days) == ingest.committed_days(spark, state)


def test_rerun_replaces_days(spark, events_path, expected):
    table = scratch_path(spark, "test_ingest")
    ingest.ingest_event_sessions(spark, events_path, table, "20251101", "20251110")
    ingest.ingest_event_sessions(spark, events_path, table)
    out = ingest.ingest_event_sessions(spark, events_path, table, "20251105", "20251106")
    assert diff(_rows(out), expected) == ""


def test_stream_in_batches_with_restart(spark, events_path, expected):
    root = scratch_path(spark, "test_stream")
    # Split the log into one file per day so the stream sees many batches.
    shards = f"{root}/events"
    scan_events(spark, events_path).repartition("event_date").write.parquet(shards)
    table, checkpoint = f"{root}/raw", f"{root}/checkpoint"
    stream_event_sessions(spark, shards, table, checkpoint, max_files_per_trigger=3)
    out = stream_event_sessions(spark, shards, table, checkpoint, max_files_per_trigger=3)
    assert diff(_rows(out), expected) == ""


def test_late_rows_update_emitted_groups(spark, events_path, expected):
    root = scratch_path(spark, "test_stream_late")
    events = scan_events(spark, events_path)
    early = events.where(F.col("event_timestamp") % 2 == 0)
    late = events.where(F.col("event_timestamp") % 2 == 1)
    folder, table, checkpoint = f"{root}/events", f"{root}/raw", f"{root}/checkpoint"
    early.write.parquet(folder)
    first = stream_event_sessions(spark, folder, table, checkpoint)
    assert diff(_rows(first), _rows(flatten_sessions(early))) == ""
    # Rows of groups already emitted arrive later in new files of the same folder.
    late.write.mode("append").parquet(folder)
    final = stream_event_sessions(spark, folder, table, checkpoint)
    assert diff(_rows(final), expected) == ""


@pytest.mark.parametrize("days_replaced", [False, True])
def test_batch_repeated_after_a_failure_counts_once(spark, events_path, expected, monkeypatch, days_replaced):
    root = scratch_path(spark, "test_stream_failure")
    shards, table, checkpoint = f"{root}/events", f"{root}/raw", f"{root}/checkpoint"
    scan_events(spark, events_path).repartition(4, "event_timestamp").write.parquet(shards)
    write, calls = streaming.write_by_day, []

    def failing(rows, path):
        calls.append(path)
        if len(calls) != 3 or days_replaced:
            write(rows, path)
        if len(calls) == 3:
            raise OSError("lost while the third batch was put in place")

    monkeypatch.setattr(streaming, "write_by_day", failing)
    with pytest.raises(Exception, match="third batch"):
        stream_event_sessions(spark, shards, table, checkpoint, max_files_per_trigger=1)
    out = stream_event_sessions(spark, shards, table, checkpoint, max_files_per_trigger=1)
    assert len(calls) == 5 and diff(_rows(out), expected) == ""
    # The failed batch's folders stay for the second call, which leaves them and its own last ones.
    assert len(snapshots.list_children(spark, f"{checkpoint}/merged")) == 4
    with pytest.raises(ValueError, match="which events"):
        stream_event_sessions(spark, shards, table, f"{root}/other")


def test_csv_roundtrip_keeps_text(spark, events_path):
    raw = as_text(flatten_sessions(scan_events(spark, events_path)))
    target = scratch_path(spark, "test_csv")
    write_sessions_csv(raw, target)
    back = read_sessions_csv(spark, target)
    assert diff([tuple(r) for r in back.collect()], [tuple(r) for r in raw.collect()]) == ""
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        read_sessions_csv(spark, target + "-missing").collect()


def test_reingesting_removes_days_without_events(spark, events_path):
    root = scratch_path(spark, "test_emptied")
    events = scan_events(spark, events_path)
    days = ["20251101", "20251102", "20251103"]
    events.where(F.col("event_date").isin(days)).write.parquet(f"{root}/all")
    events.where(F.col("event_date").isin(days[::2])).write.parquet(f"{root}/fewer")
    ingest.ingest_event_sessions(spark, f"{root}/all", f"{root}/raw")
    again = ingest.ingest_event_sessions(spark, f"{root}/fewer", f"{root}/raw", days[1], days[1])
    assert sorted(r[0] for r in again.select("event_date").distinct().collect()) == days[::2]


def test_rebuilding_clean_sessions_replaces_the_table(spark, odd_dir):
    raw = read_session_extracts(spark, f"{odd_dir}/session_extracts.parquet")
    path = scratch_path(spark, "test_rebuild")
    build_clean_sessions(raw.where("event_date = '20251101'"), path)
    second = build_clean_sessions(raw.where("event_date = '20251102'"), path)
    assert [str(r[0]) for r in second.select("event_date").distinct().collect()] == ["2025-11-02"]
