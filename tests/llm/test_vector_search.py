import math

import numpy as np
from pyspark.sql import functions as F

from cohortforge.llm.vector_search import top_k


def test_best_matches_equal_full_comparison(spark):
    r = np.random.default_rng(3)
    vectors = [list(map(float, v)) for v in r.normal(0, 0.3, (600, 12)).round(1)]
    vectors[7] = vectors[50] = vectors[51]
    odd = [None, [], [math.nan] * 12, [1.0, None], [math.inf], [2.0, 1.0]]
    rows = list(enumerate(vectors + odd))
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(4)
    got = {}
    for q, rank, v, score in top_k(table, F.col("vec_id") % 50 == 0, 5).collect():
        got.setdefault(q, []).append((rank, v, score))
    whole = {}
    for i, v in rows:
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = [math.floor(256 * float(np.float32(x))) for x in v] + [0] * (12 - len(v))
    for q in range(0, 606, 50):
        if q in whole:
            scores = sorted((-int(np.dot(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
            assert sorted(got.pop(q)) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert not got
    assert top_k(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    assert top_k(table.where("vec_id in (0, 3)"), F.col("vec_id") % 50 == 0).count() == 1
