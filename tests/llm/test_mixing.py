from collections import Counter

import pytest
from rows import prose

from cohortforge.llm import mixing
from cohortforge.llm.mixing import mix_sources, source_targets


def _shares(sizes: dict, repeats: int = 3) -> dict:
    """Targets by giving away again and again what is above a source's limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = dict(zip(names, (5, 2, 1) * len(names)))
    total, full = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in full]
        rest = total - sum(full.values())
        out = {s: rest * weights[s] / sum(weights[f] for f in free) for s in free}
        above = {s: repeats * sizes[s] for s in free if out[s] > repeats * sizes[s]}
        if not above:
            return {**out, **full}
        full |= above


@pytest.mark.parametrize("sizes", [
    {"b": 100, "a": 900, None: 50, "c": 7, "é": 0, "Z": 3000},
    {"only": 12}, {"a": 1, "b": 1, "c": 1000000}, {"a": 0, "b": 0},
])
def test_targets_share_all_words_by_weight(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert got == pytest.approx(_shares(sizes))


def test_words_taken_meet_each_target_and_follow_the_schedule(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_IN_PART", 50)
    rows = [(i, prose(i, i % 40 + 1), ("big", "mid", "small", None)[min(i % 16, 3)]) for i in range(1500)]
    rows += [(2000 + i, "x y\x0bz w " * 3, "big") for i in range(400)]
    rows += [(5000, None, "big"), (5001, " \n", "mid"), (5002, prose(1, 3000), "small"), (7, rows[7][1], rows[7][2])]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "1 AS size", "2 AS mix")
    got = mix_sources(documents.repartition(7)).collect()
    assert sorted((r.doc_id, r.text, r.source) for r in got if r.text) == sorted(r for r in rows if r[1])
    sizes, taken = Counter(), Counter()
    for r in got:
        made = r.mix_
        assert made.size == len((r.text or "").replace(" ", "_").split()) and 0 <= made.taken <= 3 * made.size
        assert len(made.positions) == -(-made.taken // made.size) if made.size else made.positions == []
        sizes[r.source] += made.size
        taken[r.source] += made.taken
    targets = _shares(sizes)
    for r in got:
        assert (r.mix_.source_size, r.mix_.target) == (sizes[r.source], pytest.approx(targets[r.source]))
    assert taken == {s: int(t + 1e-6) for s, t in targets.items()}
    places = [r.mix_.positions[0] if r.mix_.positions else 2 for r in got]
    assert places == sorted(places) and all(0 <= p < 1 or p == 2 for p in places)
    again = mix_sources(documents.repartition(3), keep=["doc_id"]).collect()
    assert sorted((r.doc_id, r.mix.taken, r.mix.positions) for r in again) == sorted((r.doc_id, r.mix_.taken, r.mix_.positions) for r in got)


def test_early_sources_are_read_early(spark):
    rows = [(i, "one two three four", "abc"[i % 3]) for i in range(3000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    half = Counter()
    whole = Counter()
    for r in mixed.collect():
        half[r.source] += sum(p < 0.5 for p in r.mix.positions)
        whole[r.source] += len(r.mix.positions)
    # By the schedules, (5.5 + 5) / 2 / 2 of 5, half, and (0.5 + 1) / 2 / 2 of 1.
    assert [half[s] / whole[s] for s in "abc"] == pytest.approx([0.525, 0.5, 0.375], abs=0.01)


def test_no_documents(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id bigint, text string, source string")).count() == 0
