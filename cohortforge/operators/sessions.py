"""From nested events to raw session rows.

A raw session row is one group of events sharing user, session id, shard
day, device category, country, source and medium.  A session that crosses
midnight or changes country therefore yields several rows; cleaning keeps
the earliest of them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortforge.functions.features import ADD_TO_CART_EVENT, PAGE_VIEW_EVENT, PURCHASE_EVENT
from cohortforge.functions.parsing import nan_to_null

SESSION_ID_PARAM = "ga_session_id"

GROUP_KEYS = (
    "user_pseudo_id",
    "session_id",
    "event_date",
    "device_type",
    "country",
    "traffic_source",
    "traffic_medium",
)

RAW_SESSION_SCHEMA = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("traffic_source", T.StringType()),
        T.StructField("traffic_medium", T.StringType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("pageviews", T.LongType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("add_to_cart_events", T.LongType()),
        T.StructField("session_start", T.LongType()),
        T.StructField("session_end", T.LongType()),
    ]
)


def event_param_int(params: Column, key: str) -> Column:
    """`int_value` of the first parameter entry whose key is exactly `key`.

    Null when the list is null or empty, the key is absent or its value is
    null; later entries with the same key are ignored.  The keys and integer
    values are taken as two parallel arrays (`params.key`,
    `params.value.int_value`), which nested-column pruning can push into the
    Parquet scan; a lambda over whole entries would read every value type.
    `get` returns null for the index -1 of an absent key instead of failing
    under ANSI mode.
    """
    position = F.array_position(params["key"], F.lit(key))
    return F.get(params["value"]["int_value"], (position - 1).cast("int"))


def extract_event_param(events: DataFrame, key: str = SESSION_ID_PARAM) -> DataFrame:
    return events.select(
        "event_timestamp",
        "user_pseudo_id",
        "event_name",
        event_param_int(F.col("event_params"), key).alias("session_id"),
    )


def _event_fields() -> list[Column]:
    return [
        F.col("event_date"),
        F.col("event_timestamp"),
        F.col("event_name"),
        F.col("user_pseudo_id"),
        F.col("device.category").alias("device_type"),
        F.col("geo.country").alias("country"),
        F.col("traffic_source.source").alias("traffic_source"),
        F.col("traffic_source.medium").alias("traffic_medium"),
        nan_to_null(F.col("ecommerce.purchase_revenue")).alias("revenue"),
    ]


def project_event_fields(events: DataFrame, *more: Column) -> DataFrame:
    """One flat row per event with the nested fields lifted to columns, and `more` columns.

    The struct fields are selected before any grouping, because the alias
    `traffic_source` would otherwise shadow the struct of the same name.
    """
    return events.select(*_event_fields(), *more)


def require_field(events: DataFrame, field: str) -> None:
    """An error names `field` (dots lead into structs) if the events lack it."""
    kind = events.schema
    for part in field.split("."):
        if not isinstance(kind, T.StructType) or part not in kind.fieldNames():
            raise ValueError(f"unknown event field: {field}")
        kind = kind[part].dataType


def _first_value(name: str) -> Column:
    """The value whose events began earliest; on ties the smallest, nulls last."""
    time, value = F.col("session_start"), F.col(name)
    first = F.struct(time.isNull().alias("a"), time.alias("b"), value.isNull().alias("c"), value.alias("value"))
    return F.min(first)["value"].alias(name)


def session_measures() -> list[Column]:
    """What a group of flat event rows adds up to."""
    name = F.col("event_name")
    return [
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(name == PAGE_VIEW_EVENT).alias("pageviews"),
        F.count_if(name == PURCHASE_EVENT).alias("transactions"),
        F.sum("revenue").alias("revenue"),
        F.count_if(name == ADD_TO_CART_EVENT).alias("add_to_cart_events"),
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
    ]


def merged_measures() -> list[Column]:
    """The measures of a session whose events were added up in several rows."""
    ends = {"session_start": F.min, "session_end": F.max}
    names = [f.name for f in RAW_SESSION_SCHEMA if f.name not in GROUP_KEYS]
    return [ends.get(name, F.sum)(name).alias(name) for name in names]


def flatten_sessions(
    events: DataFrame, session_key: str = SESSION_ID_PARAM, carried: Mapping[str, str] | None = None
) -> DataFrame:
    """Group events into raw session rows.

    Text is kept verbatim and null is its own group value.  Repeated event
    rows each count.  The aggregate is split into partial and final steps,
    so even the busiest visitor's rows are combined map-side before the
    shuffle on the seven keys.  `carried` names further columns and the event
    fields whose value on the session's first event they hold.  Events are added
    up for each of their values first: to compare values event by event, Spark
    would sort all events in memory.
    """
    carried = carried or {}
    for field in carried.values():
        require_field(events, field)
    flat = events.select(
        *_event_fields(),
        event_param_int(F.col("event_params"), session_key).alias("session_id"),
        *[F.col(field).alias(name) for name, field in carried.items()],
    )
    sessions = flat.groupBy(*GROUP_KEYS, *carried).agg(*session_measures())
    if carried:
        sessions = sessions.groupBy(*GROUP_KEYS).agg(*merged_measures(), *[_first_value(name) for name in carried])
    return sessions.select(*RAW_SESSION_SCHEMA.fieldNames(), *carried)
