"""Group vectors around centroids (k-means) in exact integer arithmetic.

The vectors become integers, so every distance and mean is exact and the result
doesn't depend on how the rows are dealt out.  The nearest centroid is found by
a tournament.  For each pair of centroids the plane halfway between them is
kept as an integer normal and a threshold; the sign of one product tells on
which side a vector lies, and the farther centroid is out.  After one test less
than there are centroids the winner is left, and only its distance is computed.

Tasks hand on sums per cluster, so a round sends a few numbers through the
driver, however many vectors there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.texts import free_name, with_results
from cohortforge.runtime import checkpointed

SCALE = 1024
#: Components are held within this, so that products of whole vectors fit 64 bits.
LARGEST = 1 << 26


@dataclass
class Clusters:
    """Final `centroids`, and `rows`: the kept columns with a struct of cluster and distance."""

    centroids: np.ndarray
    rows: DataFrame
    column: str


class Tournament:
    """Finds the nearest of a few centroids; among equals the one with the smallest number."""

    def __init__(self, centroids: np.ndarray):
        squares = (centroids * centroids).sum(axis=1)
        self.centroids = centroids
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def winners(self, vectors: np.ndarray) -> np.ndarray:
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", vectors, self.normals[best, rival]) - self.thresholds[best, rival]
            best[side > 0] = rival
        return best


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, width: int, keep: Sequence[str]) -> DataFrame:
    """Rows whose vector has `width` finite components, with floor(SCALE * x) of each as 32-bit integers in `whole`."""
    sound = (F.size(vector_col) == width) & F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    rows = vectors.where(F.coalesce(sound, F.lit(False))).select(
        F.struct(*[vectors[c] for c in keep]).alias("kept"), F.col(id_col).cast("string").alias("name"), F.col(vector_col).alias("vector")
    )

    def start():
        def run(column):
            numbers = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
            data = np.clip(numbers, -LARGEST, LARGEST).astype("<i4").tobytes()
            return [[data[at : at + 4 * width] for at in range(0, len(data), 4 * width)]]

        return run

    made = with_results(rows, ["vector"], start, "whole binary", "made", ["kept", "name"])
    return checkpointed(made.select("kept", "name", "made.whole"), "whole_vectors")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, width).astype(np.int64)


def _next_centroids(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; a cluster without vectors keeps its centroid."""
    width = centroids.shape[1]

    def add_up(batches):
        game, sums, counts = Tournament(centroids), np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), width)
            best = game.winners(vectors)
            counts += np.bincount(best, minlength=len(centroids))
            for c in range(len(centroids)):
                sums[c] += vectors[best == c].sum(axis=0)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sums) + 1) * width, pa.int32()), pa.array(sums.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(counts), lists], ["cluster", "n", "sums"])

    parts = rows.select("whole").mapInArrow(add_up, "cluster bigint, n bigint, sums array<bigint>")
    total = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    out = centroids.copy()
    for cluster, n, sums in total.collect():
        if n:
            out[cluster] = [s // n for s in sums]
    return out


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    width: int = 64,
    seed: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    name: str = "group",
    keep: Sequence[str] | None = None,
) -> Clusters:
    """Cluster the vectors that have exactly `width` components, none null or non-finite; others are left out.

    The first centroids are the vectors whose ids, after the seed, have the
    smallest SHA-256.  With fewer vectors than `clusters` there are as many
    centroids as vectors; without any, the result has no rows.  Repeated rows
    count each.  Components beyond LARGEST / SCALE count as that.
    """
    keep = list(vectors.columns if keep is None else keep)
    rows = whole_vectors(vectors, id_col, vector_col, width, keep)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce("name", F.lit(""))), 256)
    chosen = [bytes(r.whole) for r in rows.orderBy(order, "whole").select("whole").limit(clusters).collect()]
    centroids = np.frombuffer(b"".join(chosen), "<i4").reshape(-1, width).astype(np.int64)
    for _ in range(rounds if len(chosen) else 0):
        centroids = _next_centroids(rows, centroids)

    def start():
        game = Tournament(centroids)

        def run(column):
            table = _matrix(column, width)
            best = game.winners(table)
            off = table - centroids[best]
            return [pa.array(best.astype(np.int32)), pa.array((off * off).sum(axis=1))]

        return run

    found = with_results(rows, ["whole"], start, "cluster int, distance bigint", "made", ["kept"])
    column = free_name(vectors.select(*keep), name)
    return Clusters(centroids, found.select(*[F.col("kept")[c].alias(c) for c in keep], F.col("made").alias(column)), column)


def with_inertia(found: Clusters) -> DataFrame:
    """The rows with `cluster_inertia`, `inertia` (squared distances summed over the cluster and over all) and
    `centroid_sha256`, of the centroid's components joined by commas, added to their struct.

    A sum that doesn't fit 64 bits is null.
    """
    rows, group = checkpointed(found.rows, "clustered_vectors"), F.col(found.column)
    sums = dict(rows.groupBy(group.cluster).agg(F.try_sum(group.distance)).collect())
    whole = None if None in sums.values() or sum(sums.values()) >> 63 else sum(sums.values())
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    table = [(c, sums[c], whole, names[c]) for c in sums]
    # One row a cluster.
    facts = rows.sparkSession.createDataFrame(table, "c int, own bigint, whole bigint, sha string")
    others = [c for c in rows.columns if c != found.column]
    return rows.join(F.broadcast(facts), group.cluster == F.col("c")).select(
        *[rows[c] for c in others],
        group.withField("cluster_inertia", F.col("own")).withField("inertia", F.col("whole")).withField("centroid_sha256", F.col("sha")).alias(found.column),
    )
