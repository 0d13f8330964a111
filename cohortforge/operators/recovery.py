"""Whole sessions, with the events that came without a session id.

An event without an id belongs to what its user did just before or after.  A
user's events fall into stretches without long gaps; within its stretch an
event takes the id before it, else the one after it.

One visitor may hold a third of all events, so a user's timeline is cut into
chunks of about equal size by Spark's range partitioner.  Stretches are followed
within each chunk; only those at the edges of a chunk can go on in the next,
and they are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.operators.sessions import (
    GROUP_KEYS,
    RAW_SESSION_SCHEMA,
    SESSION_ID_PARAM,
    event_param_int,
    project_event_fields,
    session_measures,
)
from cohortforge.runtime import checkpointed

GAP_MINUTES = 30
_FIRST = ("event_date", "device_type", "country", "traffic_source", "traffic_medium")
_TIME = "event_timestamp"


def stretch_ids(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """user_pseudo_id, event_timestamp and found_id of each moment at which a user has events without session_id.

    found_id is the id of the latest event with one, up to that moment and in
    the same stretch; else of the earliest later one; else the stretch's first
    second.  Where events of one moment have several ids the least counts.
    """
    user, gap = "user_pseudo_id", gap_minutes * 60_000_000
    moments = events.where(F.col(user).isNotNull()).groupBy(user, _TIME).agg(
        F.min("session_id").alias("id"), F.max(F.col("session_id").isNull()).alias("open")
    )
    chunked = moments.repartitionByRange(user, _TIME).withColumn("chunk", F.spark_partition_id())
    in_chunk = Window.partitionBy(user, "chunk").orderBy(_TIME)
    apart = F.coalesce(F.col(_TIME) - F.lag(_TIME).over(in_chunk) > gap, F.lit(False))
    # Written once, so that all steps see the same chunks.
    rows = checkpointed(chunked.withColumn("apart", apart).withColumn("part", F.count_if("apart").over(in_chunk)).drop("apart"), "user_moments")

    # The first and last part of each chunk, for users that go on in another chunk: at most two a chunk.
    edges = rows.groupBy("chunk").agg(F.min(user).alias("lo"), F.max(user).alias("hi"))
    cut = edges.select(F.explode(F.array_distinct(F.array("lo", "hi"))).alias(user)).groupBy(user).count().where("count > 1").select(user)
    mine = rows.join(F.broadcast(cut), user)
    last = mine.groupBy(user, "chunk").agg(F.max("part").alias("last"))
    known = F.when(F.col("id").isNotNull(), F.struct(_TIME, "id"))
    parts = mine.join(F.broadcast(last), [user, "chunk"]).where("part = 0 or part = last").groupBy(user, "chunk", "part").agg(
        F.min(_TIME).alias("start"), F.max(_TIME).alias("stop"), F.min(known)["id"].alias("first_id"), F.max(known)["id"].alias("last_id")
    )
    by_user = Window.partitionBy(user).orderBy("chunk", "part")
    parts = parts.withColumn("new", F.coalesce(F.col("start") - F.lag("stop").over(by_user) > gap, F.lit(False)))
    parts = parts.withColumn("stretch", F.count_if("new").over(by_user))
    stretch = Window.partitionBy(user, "stretch")
    ordered = stretch.orderBy("chunk", "part")
    whole = (Window.unboundedPreceding, Window.unboundedFollowing)
    carried = parts.select(
        user, "chunk", "part", F.min("start").over(stretch).alias("began"),
        F.last("last_id", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("id_before"),
        F.first("first_id", ignorenulls=True).over(ordered.rowsBetween(*whole)).alias("stretch_id"),
    )

    # Without an id before it, a moment's next id is the first of all.  To look for it from each moment on
    # would read the rest of the part again for every row.
    part = Window.partitionBy(user, "chunk", "part")
    moment = part.orderBy(_TIME)
    local = rows.select(
        user, _TIME, "chunk", "part", "open", F.min(_TIME).over(part).alias("start"),
        F.last("id", ignorenulls=True).over(moment.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.first("id", ignorenulls=True).over(moment.rowsBetween(*whole)).alias("part_id"),
    ).where("open")
    second = F.floor(F.coalesce("began", "start") / 1_000_000)
    found = F.coalesce("before", "id_before", "part_id", "stretch_id", second).cast("bigint")
    return local.join(F.broadcast(carried), [user, "chunk", "part"], "left").select(user, _TIME, found.alias("found_id"))


def recover_sessions(events: DataFrame, session_key: str = SESSION_ID_PARAM, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per user and session id over all events, those without an id included.

    Descriptive columns are those of the session's first event, by time and then
    by value, nulls last.  Events without a user keep the id that they have.
    recovered_events counts the events that were given an id.
    """
    flat = project_event_fields(events, event_param_int(F.col("event_params"), session_key).alias("session_id"))
    flat = checkpointed(flat, "flat_events")
    lost = F.col("session_id").isNull() & F.col("user_pseudo_id").isNotNull()
    given = flat.where(lost).join(stretch_ids(flat, gap_minutes), ["user_pseudo_id", _TIME]).withColumn("session_id", F.col("found_id"))
    rows = flat.where(~lost).withColumn("given", F.lit(0)).unionByName(given.drop("found_id").withColumn("given", F.lit(1)))
    parts = [F.col(_TIME)] + [f for c in _FIRST for f in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c))]
    sessions = rows.groupBy("user_pseudo_id", "session_id").agg(
        F.min(F.struct(*parts)).alias("first"), *session_measures(), F.sum("given").alias("recovered_events")
    )
    measures = [c for c in RAW_SESSION_SCHEMA.fieldNames() if c not in GROUP_KEYS]
    return sessions.select("user_pseudo_id", "session_id", *[f"first.{c}" for c in _FIRST], *measures, "recovered_events")
