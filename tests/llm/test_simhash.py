import random

import numpy as np
from rows import documents, prose

from cohortforge.llm.components import connected_components
from cohortforge.llm.simhash import fingerprint, fingerprint_links, near_duplicates


def _components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in linked:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_links_reach_all_close_fingerprints(spark):
    r = random.Random(1)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        p = r.getrandbits(64)
        for _ in range(r.choice([1, 2, 5, 150])):
            prints.add(p)
            for b in r.sample(range(64), r.randint(1, 4)):
                p ^= 1 << b
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(x,) for x in signed], "bits bigint").repartition(5)
    links = [tuple(x) for x in fingerprint_links(table).collect()]
    distance = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    close = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if distance(a, b) <= 2]
    assert _components(signed, links) == _components(signed, close)


def test_components_of_a_long_chain(spark):
    order = random.Random(2).sample(range(300), 300)
    edges = list(zip(order, order[1:])) + [(400, 401), (401, 400), (500, 500)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()))
    assert found == {**dict.fromkeys(range(300), 0), 400: 400, 401: 400}


def test_documents(spark):
    base = prose(1, 3000)
    texts = [None, "", "One", "one", base, base.upper(), base + " more", prose(2, 80), prose(3, 80), " \t", "a b"]
    rows = {r.doc_id: r for r in near_duplicates(documents(spark, texts, 5)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i + 5].fingerprint == f"{fingerprint((text or '').encode()):016x}"
    assert {rows[i + 5].component_id for i in (0, 1, 9)} == {5}
    assert rows[8].component_id == 7 and {rows[i + 5].component_id for i in (4, 5, 6)} == {9}
    assert near_duplicates(documents(spark, texts).limit(0)).count() == 0
