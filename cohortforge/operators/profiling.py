"""Profiles of session tables: overview, breakdowns, distributions, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.functions import features as feat
from cohortforge.functions.parsing import is_missing
from cohortforge.operators.cleaning import coerce_types
from cohortforge.operators.history import history_order
from cohortforge.operators.ranking import exact_quantiles

VARIANT_MEAN_COLUMNS = ("converted", "revenue", "pageviews", "add_to_cart_events", "session_duration_sec")


def session_overview(clean: DataFrame) -> DataFrame:
    """One row: sessions, exact distinct users, date range, conversion,
    mean duration and bounce rate."""
    return clean.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.avg("converted").alias("conversion_rate"),
        F.avg("session_duration_sec").alias("avg_session_duration"),
        F.avg("is_bounce_proxy").alias("bounce_rate"),
    )


def device_breakdown(clean: DataFrame, column: str = "device_type") -> DataFrame:
    """Sessions per value of `column`, most frequent first."""
    return clean.groupBy(column).agg(F.count(F.lit(1)).alias("sessions")).orderBy(
        F.desc("sessions"), F.asc_nulls_last(column)
    )


def purchaser_revenue_stats(clean: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of revenue > 0.

    Quartiles are exact with linear interpolation and computed without
    gathering all revenues in one task (see `exact_quantiles`).
    """
    buyers = clean.where(F.col("revenue") > 0).select("revenue")
    moments = buyers.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("revenue").alias("mean"),
        F.stddev_samp("revenue").alias("std"),
        F.min("revenue").alias("min"),
        F.max("revenue").alias("max"),
    )
    quartiles = exact_quantiles(buyers, "revenue", (0.25, 0.5, 0.75)).select(
        F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75")
    )
    # Two one-row results side by side: union them and keep each column's value.
    both = moments.unionByName(quartiles, allowMissingColumns=True)
    return both.agg(
        *[F.max(c).alias(c) for c in ("n", "mean", "std", "min", "p25", "p50", "p75", "max")]
    ).select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "mean", "std", "min", "p25", "p50", "p75", "max")


def null_profile(raw: DataFrame) -> DataFrame:
    """Share of missing values (null or a missing token) in every column."""
    shares = raw.agg(*[F.avg(is_missing(F.col(c).cast("string")).cast("double")).alias(c) for c in raw.columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_fraction")) for c in raw.columns])
    return shares.select(F.inline(pairs))


def first_device_per_user(clean: DataFrame) -> DataFrame:
    """Device of each user's first session (start, unknown last, then id).

    A minimum over a struct is an aggregate with a map-side combine, so a
    heavy user costs no more than a light one.
    """
    first = clean.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id").agg(
        F.min(
            F.struct(
                F.col("session_start").isNull(),
                F.col("session_start"),
                F.col("session_id").isNull(),
                F.col("session_id"),
                F.col("device_type").alias("device_type"),
            )
        ).alias("_first")
    )
    return first.select("user_pseudo_id", F.col("_first.device_type").alias("device_type"))


def preview_sessions(clean: DataFrame, n: int = 10) -> DataFrame:
    """First n rows in user, start and session-id order (a top-k, not a sort)."""
    return clean.orderBy(F.col("user_pseudo_id").asc_nulls_last(), *history_order()).limit(n)


def recent_engagement_per_user(raw: DataFrame, n: int = 20) -> DataFrame:
    """Engagement of each user's n latest converting raw rows.

    Rows are typed but not filled or deduplicated.  The per-user limit runs
    before and after the shuffle, so at most n rows per user and task move.
    """
    typed = coerce_types(raw).where((F.col("transactions") > 0) & F.col("user_pseudo_id").isNotNull())
    duration = feat.session_duration(F.col("session_start"), F.col("session_end"))
    scored = typed.select(
        "user_pseudo_id",
        "session_id",
        "event_date",
        "session_start",
        feat.engagement_score(F.col("pageviews"), F.col("event_count"), duration).alias("engagement_score"),
    )
    latest = Window.partitionBy("user_pseudo_id").orderBy(
        F.col("event_date").desc_nulls_last(),
        F.col("session_start").desc_nulls_last(),
        F.col("session_id").desc_nulls_last(),
    )
    return scored.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") <= n).drop("_rn")


def variant_means(stages: dict[str, DataFrame], columns=VARIANT_MEAN_COLUMNS) -> DataFrame:
    """Mean of each column per experiment, stage and variant."""
    parts = []
    for stage, df in stages.items():
        parts.append(
            df.groupBy("experiment_id", "variant").agg(*[F.avg(c).alias(c) for c in columns]).withColumn(
                "stage", F.lit(stage)
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("experiment_id", "stage", "variant", *columns)
