"""Exact top-k search by inner product, after the MaxScore method.

The dimensions of a query play the part of its terms.  For each shard of
vectors a dimension's largest possible contribution is known, so dimensions
split into essential ones and the rest, whose bounds together can't lift a
vector that has nothing else to the score that a place among the best k takes.
Essential dimensions are summed for all vectors of the shard; the others are
looked up only for vectors that can still reach that score.  The best k of
each shard are merged.

The queries are a chosen part of the table.  They are sent to the tasks in
blocks of `QUERY_BLOCK`, one Spark job a block, so memory doesn't grow with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.runtime import scratch_path

QUERY_BLOCK = 4096
#: Vectors that a task holds at once.
SHARD_ROWS = 8192
SCALE = 256
#: Dimensions summed before vectors are dropped, again and again.
STEP = 8


def quantised(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Vectors as integers floor(SCALE * x); those that are null or hold null, NaN or infinity are left out."""
    sound = F.col(vector_col).isNotNull() & F.col(id_col).isNotNull() & F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE))
    return vectors.where(sound).select(F.col(id_col).alias("vec_id"), whole.alias("vector"))


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Rows of numbers; shorter vectors count as zero where they end."""
    lengths = np.diff(column.offsets.to_numpy())
    width = max(int(lengths.max(initial=0)), width or 0)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def best_in_shard(query: np.ndarray, own: int, ids: np.ndarray, shard: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, least: float):
    """The shard's best k (scores, ids) for one query that reach the score `least`, ties to smaller ids."""
    bounds = np.maximum(query * low, query * high)
    order = np.argsort(-np.abs(query) * (high - low), kind="stable")
    rest = np.concatenate([np.cumsum(bounds[order][::-1])[::-1], [0]])
    alive = np.nonzero(ids != own)[0]
    scores = np.zeros(len(alive), np.int64)
    for at in range(0, len(order), STEP):
        some = order[at : at + STEP]
        scores += (shard[:, some] if len(alive) == len(shard) else shard[np.ix_(alive, some)]) @ query[some]
        if least > -np.inf:
            keep = scores + rest[min(at + STEP, len(order))] >= least
            if not keep.all():
                alive, scores = alive[keep], scores[keep]
    if len(alive) > k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        alive, scores = alive[scores >= floor], scores[scores >= floor]
    top = np.lexsort((ids[alive], -scores))[:k]
    return scores[top], ids[alive[top]]


def _query_blocks(queries: DataFrame) -> Iterator[list]:
    block: list = []
    for row in queries.toLocalIterator():
        block.append(row)
        if len(block) == QUERY_BLOCK:
            yield block
            block = []
    if block:
        yield block


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best matches of each query.

    Scores are exact inner products of `quantised` vectors; ties go to smaller
    ids.  A query's own id is never among its matches.  Of queries with the same
    id and different vectors, the one that sorts first counts.
    """
    whole = quantised(vectors, id_col, vector_col)
    chosen = quantised(vectors.where(is_query), id_col, vector_col).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    spark = vectors.sparkSession
    path = scratch_path(spark, "vector_matches")
    schema = "query_id bigint, vec_id bigint, score bigint"
    spark.createDataFrame([], schema).write.parquet(path)
    for block in _query_blocks(chosen):
        width = max(len(v) for _, v in block)
        matrix = np.zeros((len(block), width), np.int64)
        for i, (_, v) in enumerate(block):
            matrix[i, : len(v)] = v
        sent = spark.sparkContext.broadcast((np.array([q for q, _ in block], np.int64), matrix))

        def search(batches, sent=sent):
            names, queries = sent.value
            tops: list = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(names)
            for batch in batches:
                for at in range(0, batch.num_rows, SHARD_ROWS):
                    part = batch.slice(at, SHARD_ROWS)
                    ids = part.column(0).to_numpy(zero_copy_only=False)
                    shard = _matrix(part.column(1), queries.shape[1])
                    low, high = shard.min(axis=0), shard.max(axis=0)
                    padded = np.pad(queries, ((0, 0), (0, shard.shape[1] - queries.shape[1])))
                    for i, query in enumerate(padded):
                        scores, found = tops[i]
                        least = scores[-1] if len(scores) == k else -np.inf
                        new, more = best_in_shard(query, names[i], ids, shard, low, high, k, least)
                        scores, found = np.concatenate([scores, new]), np.concatenate([found, more])
                        top = np.lexsort((found, -scores))[:k]
                        tops[i] = scores[top], found[top]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(names, [len(s) for s, _ in tops])),
                    pa.array(np.concatenate([f for _, f in tops])),
                    pa.array(np.concatenate([s for s, _ in tops])),
                ],
                ["query_id", "vec_id", "score"],
            )

        whole.mapInArrow(search, schema).write.mode("append").parquet(path)
        sent.unpersist()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = spark.read.schema(schema).parquet(path).withColumn("rank", F.row_number().over(best))
    return merged.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
