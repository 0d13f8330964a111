"""Exact ranks and quantiles that never put a whole large group in one task.

A `row_number()` over a group sends the whole group through one task; a
stratum can hold a third of all users and an experiment without strata
holds all of them.  Ranks are therefore taken in two levels:

1. rows are cut into buckets by a monotone function of the sort score and
   counted per (group, bucket), a table bounded by groups x buckets;
2. a running sum over that small table gives each bucket's offset;
3. the rank is the offset plus the row number inside the bucket.

The result equals a plain rank by (score, tie columns) within the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.runtime import checkpointed

DEFAULT_BUCKETS = 1024


def exact_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    tie_cols: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add `_rank` (1-based, by score then tie columns) and `_group_n`.

    `score_col` must be a double in [0, 1), such as a keyed uniform draw;
    group columns must not be null.
    """
    group_cols = list(group_cols)
    bucket = F.least(F.floor(F.col(score_col) * buckets), F.lit(buckets - 1)).cast("int")
    scored = df.withColumn("_bucket", bucket)
    counts = scored.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_n"))
    by_group = Window.partitionBy(*group_cols)
    offsets = counts.select(
        *group_cols,
        "_bucket",
        F.coalesce(
            F.sum("_bucket_n").over(by_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_bucket_n").over(by_group).alias("_group_n"),
    )
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(score_col, *tie_cols)
    ranked = scored.withColumn("_in_bucket", F.row_number().over(within))
    return (
        ranked.join(offsets, [*group_cols, "_bucket"])
        .withColumn("_rank", F.col("_offset") + F.col("_in_bucket"))
        .drop("_bucket", "_offset", "_in_bucket")
    )


def exact_quantiles(values: DataFrame, value_col: str, probs: Sequence[float]) -> DataFrame:
    """Exact linear-interpolation quantiles of a column, in one row.

    The value at probability p sits at position (n - 1) * p of the ascending
    values, interpolated between its neighbours.  Distinct values are counted
    first (a heavy value collapses map-side), range-partitioned into ordered
    chunks, and given cumulative positions with a per-chunk running sum plus
    chunk offsets; only the few values around the wanted positions are kept.
    Output columns: `n` and `q0`, `q1`, ... in the order of `probs`.
    """
    counted = values.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias("_c"))
    chunked = checkpointed(
        counted.repartitionByRange(F.col(value_col)).withColumn("_chunk", F.spark_partition_id()),
        "quantile_chunks",
    )
    chunk_sizes = chunked.groupBy("_chunk").agg(F.sum("_c").alias("_chunk_n"))
    chunk_offsets = chunk_sizes.select(
        "_chunk",
        F.coalesce(
            F.sum("_chunk_n").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_chunk_offset"),
        F.sum("_chunk_n").over(Window.partitionBy(F.lit(1))).alias("n"),
    )
    within = Window.partitionBy("_chunk").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    positioned = (
        chunked.withColumn("_before", F.coalesce(F.sum("_c").over(within), F.lit(0)))
        .join(F.broadcast(chunk_offsets), "_chunk")
        .withColumn("_first", F.col("_chunk_offset") + F.col("_before"))
        .withColumn("_last", F.col("_first") + F.col("_c") - 1)
    )
    wanted = []
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1).cast("double") * F.lit(float(p))
        wanted.append((i, F.floor(pos), F.ceil(pos), pos))
    picks = []
    for i, lo, hi, pos in wanted:
        lo_value = F.max(F.when((F.col("_first") <= lo) & (lo <= F.col("_last")), F.col(value_col)))
        hi_value = F.max(F.when((F.col("_first") <= hi) & (hi <= F.col("_last")), F.col(value_col)))
        frac = F.max(pos - lo)
        picks.append((lo_value + (hi_value - lo_value) * frac).alias(f"q{i}"))
    covering = None
    for _, lo, hi, _pos in wanted:
        cond = ((F.col("_first") <= lo) & (lo <= F.col("_last"))) | ((F.col("_first") <= hi) & (hi <= F.col("_last")))
        covering = cond if covering is None else covering | cond
    return positioned.where(covering).agg(F.max("n").alias("n"), *picks)
