"""Per-user history features that survive a visitor holding a third of all rows.

For each session the features sum the same user's strictly earlier
sessions, ordered by `session_start` (unknown starts last) and then by the
session id as text.  A plain window partitioned by user would put the
busiest visitor in one task.  Instead the rows are range-partitioned on
(user, start, session id): every partition is a contiguous slice of that
global order and about equally large, so a heavy user is cut into several
slices ("chunks").

1. Within each (user, chunk) a running window gives the sums of earlier rows.
2. Only users that straddle a chunk boundary need more: at most the first
   and last user of each chunk, so at most two per partition.  Their
   per-chunk totals form a table bounded by the partition count; a window
   over it gives each chunk's offset, which is broadcast and added back.

Chunk ids come from the range partitioner and are pinned by writing the
chunked running sums once as a table under the checkpoint folder, so every
branch that reads them sees the same ids, also after a task or executor is
lost.  (An eager `checkpoint()` would compute its input twice: once to
count it and once to save it.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.runtime import checkpointed

USER = "user_pseudo_id"
HISTORY_COLUMNS = (
    "prior_sessions",
    "prior_pageviews",
    "prior_revenue",
    "prior_transactions",
    "prior_avg_engagement",
)

# (running column, measure summed, or None to count rows)
_RUNNING = (
    ("_h_n", None),
    ("_h_pv", "pageviews"),
    ("_h_rev", "revenue"),
    ("_h_tx", "transactions"),
    ("_h_eng", "engagement_score"),
)


def history_order():
    return [F.col("session_start").asc_nulls_last(), F.col("session_id").asc_nulls_last()]


def _earlier_rows(spec):
    return spec.rowsBetween(Window.unboundedPreceding, -1)


def add_user_history(sessions: DataFrame) -> DataFrame:
    """Add the five `prior_*` columns; rows without a user get null history
    and a prior mean engagement of 0.

    Rows without a user go through the same written table (spread over
    chunks by start and session id), so the input is computed once.
    """
    chunked = sessions.repartitionByRange(F.col(USER).asc_nulls_first(), *history_order()).withColumn(
        "_chunk", F.spark_partition_id()
    )
    earlier = _earlier_rows(Window.partitionBy(USER, "_chunk").orderBy(*history_order()))
    running = []
    for name, measure in _RUNNING:
        if measure is None:
            running.append(F.count(F.lit(1)).over(earlier).alias(name))
        else:
            running.append(F.sum(measure).over(earlier).alias(name))
    running.append(F.count("engagement_score").over(earlier).alias("_h_eng_n"))
    local = checkpointed(chunked.select("*", *running), "user_history_chunks")

    edges = local.where(F.col(USER).isNotNull()).groupBy("_chunk").agg(
        F.min(USER).alias("_lo"), F.max(USER).alias("_hi")
    )
    straddling = edges.select(F.explode(F.array("_lo", "_hi")).alias(USER)).distinct()
    totals = (
        local.join(F.broadcast(straddling), USER)
        .groupBy(USER, "_chunk")
        .agg(
            F.count(F.lit(1)).alias("_t_n"),
            F.sum("pageviews").alias("_t_pv"),
            F.sum("revenue").alias("_t_rev"),
            F.sum("transactions").alias("_t_tx"),
            F.sum("engagement_score").alias("_t_eng"),
            F.count("engagement_score").alias("_t_eng_n"),
        )
    )
    before = _earlier_rows(Window.partitionBy(USER).orderBy("_chunk"))
    offsets = totals.select(
        USER,
        "_chunk",
        *[F.sum(f"_t_{s}").over(before).alias(f"_o_{s}") for s in ("n", "pv", "rev", "tx", "eng", "eng_n")],
    )
    joined = local.join(F.broadcast(offsets), [USER, "_chunk"], "left")

    def total(s: str):
        return F.coalesce(F.col(f"_h_{s}"), F.lit(0)) + F.coalesce(F.col(f"_o_{s}"), F.lit(0))

    known = F.col(USER).isNotNull()
    eng_n = total("eng_n")
    return joined.select(
        *sessions.columns,
        F.when(known, total("n")).cast("bigint").alias("prior_sessions"),
        F.when(known, total("pv")).cast("bigint").alias("prior_pageviews"),
        F.when(known, total("rev")).cast("double").alias("prior_revenue"),
        F.when(known, total("tx")).cast("bigint").alias("prior_transactions"),
        F.when(known & (eng_n > 0), total("eng").cast("double") / eng_n).otherwise(F.lit(0.0)).alias(
            "prior_avg_engagement"
        ),
    )
