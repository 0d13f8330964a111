"""Joins on a user that one busy user can't hold up.

A visitor may hold a third of all rows.  Their rows are dealt to several slices,
and what is joined to them is repeated for each slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_IN_SLICE = 50_000


def join_in_slices(rows: DataFrame, few: DataFrame, key: str = "user_pseudo_id", rows_in_slice: int = ROWS_IN_SLICE) -> DataFrame:
    """Inner join of `rows` (many a key) and `few` (a few a key) on `key`.

    `rows` is read twice: keys with more than `rows_in_slice` rows are found
    first.  There is at most one such key for that many rows, so they can be
    broadcast.
    """
    busy = rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > rows_in_slice)
    busy = F.broadcast(busy.select(key, F.ceil(F.col("_n") / rows_in_slice).cast("int").alias("_slices")))
    slices = F.coalesce("_slices", F.lit(1))
    dealt = F.pmod(F.xxhash64(*[c for c in rows.columns if c != key]), slices).cast("int")
    left = rows.join(busy, key, "left").withColumn("_slice", dealt).drop("_slices")
    right = few.join(busy, key, "left").withColumn("_slice", F.explode(F.sequence(F.lit(0), slices - 1))).drop("_slices")
    return left.join(right, [key, "_slice"]).drop("_slice")
