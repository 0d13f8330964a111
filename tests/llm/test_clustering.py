import hashlib
import math

import numpy as np

from cohortforge.llm.clustering import Tournament, cluster_vectors, with_inertia

WIDTH = 6


def _expected(rows, k, rounds):
    """Plain integer k-means."""
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows}
    order = sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [whole[i] for i in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for v in whole.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, vs in groups.items():
            centroids[n] = [sum(c) // len(vs) for c in zip(*vs)]
    return {i: nearest(v)[::-1] for i, v in whole.items()}, centroids


def test_clusters_equal_plain_integer_means(spark):
    r = np.random.default_rng(2)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate((r.normal(0, 1, (400, WIDTH)) + r.integers(0, 3, (400, 1))).round(1))]
    rows += [(400 + i, rows[0][1]) for i in range(50)]
    odd = [(900, None), (901, []), (902, [1.0] * (WIDTH - 1)), (903, [1.0] * (WIDTH + 1)), (904, [math.nan] * WIDTH), (905, [None] * WIDTH)]
    odd += [(906, [math.inf] * WIDTH)]
    table = spark.createDataFrame([(i, v, i) for i, v in rows + odd], "vec_id bigint, embedding array<float>, cluster bigint").repartition(5)
    found = cluster_vectors(table, clusters=5, rounds=4, width=WIDTH)
    got = {r.vec_id: r for r in with_inertia(found).collect()}
    expected, centroids = _expected(rows, 5, 4)
    assert {i: (r.group.cluster, r.group.distance) for i, r in got.items()} == expected
    assert all(r.cluster == i for i, r in got.items())
    total = sum(d for _, d in expected.values())
    for r in got.values():
        own = r.group.cluster
        assert (r.group.inertia, r.group.cluster_inertia) == (total, sum(d for c, d in expected.values() if c == own))
        assert r.group.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[own])).encode()).hexdigest()


def test_few_or_no_vectors(spark):
    schema = "vec_id bigint, embedding array<double>"
    two = spark.createDataFrame([(1, [0.5, 1e300]), (None, [-1.0, 2.0])], schema)
    assert sorted(r.group.distance for r in with_inertia(cluster_vectors(two, width=2)).collect()) == [0, 0]
    assert with_inertia(cluster_vectors(two.limit(0), width=2)).count() == 0


def test_ties_go_to_the_smaller_number():
    game = Tournament(np.array([[4, 0], [0, 0], [4, 0], [2, 2]]))
    assert game.winners(np.array([[2, 0], [4, 0], [5, 1], [2, 9]])).tolist() == [0, 0, 0, 3]
