"""Validate, type, normalise and deduplicate raw session rows.

The steps run in this order: check the 14 columns, coerce types, fill
missing measures, normalise categoricals, keep one row per (user, session
id), derive session features, then add per-user history.  Input columns may
be text (session extracts) or already typed (sessions built from events).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortforge.functions import features as feat
from cohortforge.functions.parsing import (
    missing_to_null,
    nan_to_null,
    normalize_category,
    parse_count,
    parse_day,
    parse_decimal,
    parse_integer,
)
from cohortforge.operators.history import add_user_history
from cohortforge.sources.tables import SESSION_COLUMNS

COUNT_COLUMNS = ("event_count", "pageviews", "transactions", "add_to_cart_events")
# Categorical columns and whether each is upper-cased (else lower-cased).
CATEGORICAL_CASE = (
    ("device_type", False),
    ("country", True),
    ("traffic_source", False),
    ("traffic_medium", False),
)
# Tie-break order for duplicate fragments of one (user, session id), after
# the key itself; every column ascending with nulls last.
FRAGMENT_ORDER = (
    "event_date",
    "session_start",
    "device_type",
    "country",
    "traffic_source",
    "traffic_medium",
    "event_count",
    "pageviews",
    "transactions",
    "revenue",
    "add_to_cart_events",
    "session_end",
)

CLEAN_SESSION_SCHEMA = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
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
        T.StructField("converted", T.IntegerType()),
        T.StructField("session_duration_sec", T.DoubleType()),
        T.StructField("is_bounce_proxy", T.IntegerType()),
        T.StructField("engagement_score", T.DoubleType()),
        T.StructField("prior_sessions", T.LongType()),
        T.StructField("prior_pageviews", T.LongType()),
        T.StructField("prior_revenue", T.DoubleType()),
        T.StructField("prior_transactions", T.LongType()),
        T.StructField("prior_avg_engagement", T.DoubleType()),
    ]
)
CLEAN_COLUMNS = tuple(CLEAN_SESSION_SCHEMA.fieldNames())
HISTORY_COLUMNS = tuple(c for c in CLEAN_COLUMNS if c.startswith("prior_"))


def require_columns(df: DataFrame, required=SESSION_COLUMNS) -> None:
    """Fail before any work when a required column is absent, naming all of them."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def _id_text(df: DataFrame, name: str) -> Column:
    """Ids stay verbatim text; a typed id becomes its decimal text."""
    c = F.col(name)
    return missing_to_null(c) if _is_text(df, name) else c.cast("string")


def _day(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DateType):
        return F.col(name)
    return parse_day(F.col(name).cast("string"))


def _count(df: DataFrame, name: str) -> Column:
    if _is_text(df, name):
        return parse_count(F.col(name))
    return F.col(name).cast("double").try_cast("bigint")


def _money(df: DataFrame, name: str) -> Column:
    if _is_text(df, name):
        return parse_decimal(F.col(name))
    value = nan_to_null(F.col(name).cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def _micros(df: DataFrame, name: str) -> Column:
    if _is_text(df, name):
        return parse_integer(F.col(name))
    return F.col(name).cast("bigint")


def coerce_types(raw: DataFrame) -> DataFrame:
    """Typed ids, day, counts, revenue and timestamps; invalid values become null."""
    return raw.select(
        _id_text(raw, "user_pseudo_id").alias("user_pseudo_id"),
        _id_text(raw, "session_id").alias("session_id"),
        _day(raw, "event_date").alias("event_date"),
        *[_count(raw, c).alias(c) for c in ("event_count", "pageviews", "transactions")],
        _money(raw, "revenue").alias("revenue"),
        _count(raw, "add_to_cart_events").alias("add_to_cart_events"),
        _micros(raw, "session_start").alias("session_start"),
        _micros(raw, "session_end").alias("session_end"),
    )


def fill_missing_measures(raw: DataFrame) -> DataFrame:
    """Revenue and the four counts parsed, with missing replaced by zero."""
    return raw.select(
        _id_text(raw, "user_pseudo_id").alias("user_pseudo_id"),
        F.col("session_id").cast("string").alias("session_id"),
        F.coalesce(_money(raw, "revenue"), F.lit(0.0)).alias("revenue"),
        *[F.coalesce(_count(raw, c), F.lit(0).cast("bigint")).alias(c) for c in COUNT_COLUMNS],
    )


def normalize_categoricals(raw: DataFrame) -> DataFrame:
    return raw.select(
        _id_text(raw, "user_pseudo_id").alias("user_pseudo_id"),
        F.col("session_id").cast("string").alias("session_id"),
        *[normalize_category(F.col(c), upper).alias(c) for c, upper in CATEGORICAL_CASE],
    )


def typed_sessions(raw: DataFrame, stored_ids: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """All 14 columns typed, measures filled and categoricals normalised.

    Missing-value text such as `NA` in session ids becomes null, unless
    `stored_ids` asks for them as they are.  Columns in `keep` stay verbatim.
    """
    upper = dict(CATEGORICAL_CASE)
    cols = {
        "user_pseudo_id": _id_text(raw, "user_pseudo_id"),
        "session_id": F.col("session_id").cast("string") if stored_ids else _id_text(raw, "session_id"),
        "event_date": _day(raw, "event_date"),
        "revenue": F.coalesce(_money(raw, "revenue"), F.lit(0.0)),
        "session_start": _micros(raw, "session_start"),
        "session_end": _micros(raw, "session_end"),
    }
    for c in COUNT_COLUMNS:
        cols[c] = F.coalesce(_count(raw, c), F.lit(0).cast("bigint"))
    for c in upper:
        cols[c] = normalize_category(F.col(c), upper[c])
    return raw.select(*[cols[c].alias(c) for c in SESSION_COLUMNS], *keep)


def dedup_sessions(typed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (user, session id), nulls equal: the earliest fragment.

    "Earliest" is the minimum of a struct of (is-null flag, value) pairs in
    `FRAGMENT_ORDER`, which sorts each column ascending with nulls last.  As
    an aggregate it combines map-side, so a group of many copies collapses
    before the shuffle instead of landing whole in one task.  Columns in `keep`
    are compared last.
    """
    order = (*FRAGMENT_ORDER, *keep)
    parts = []
    for c in order:
        parts += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    first = typed.groupBy("user_pseudo_id", "session_id").agg(F.min(F.struct(*parts)).alias("_first"))
    return first.select(
        "user_pseudo_id",
        "session_id",
        *[F.col(f"_first.{c}").alias(c) for c in order],
    ).select(*SESSION_COLUMNS, *keep)


def add_session_features(df: DataFrame) -> DataFrame:
    duration = feat.session_duration(F.col("session_start"), F.col("session_end"))
    with_duration = df.withColumns(
        {
            "converted": feat.conversion_flag(F.col("transactions")),
            "session_duration_sec": duration,
        }
    )
    return with_duration.withColumns(
        {
            "is_bounce_proxy": feat.bounce_flag(F.col("pageviews"), F.col("session_duration_sec")),
            "engagement_score": feat.engagement_score(
                F.col("pageviews"), F.col("event_count"), F.col("session_duration_sec")
            ),
        }
    )


def session_features(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The clean table without the columns that need a user's earlier sessions.

    `keep` names further columns of `raw` that stay as they are, to stratify or
    segment by; their names must not be those of clean columns.
    """
    require_columns(raw, (*SESSION_COLUMNS, *keep))
    taken = [c for c in keep if c in CLEAN_COLUMNS]
    if taken:
        raise ValueError(f"columns to keep have names of clean columns: {taken}")
    deduped = dedup_sessions(typed_sessions(raw, keep=keep), keep)
    return add_session_features(deduped).select(*[c for c in CLEAN_COLUMNS if c not in HISTORY_COLUMNS], *keep)


def clean_sessions(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw session rows (text or typed) to the 23-column clean table, and the columns in `keep`."""
    return add_user_history(session_features(raw, keep)).select(*CLEAN_COLUMNS, *keep)
