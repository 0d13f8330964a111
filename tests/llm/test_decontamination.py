import re

import pytest
from rows import documents, prose

from cohortforge.llm.decontamination import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(text, items, window=10):
    words, hit, found = _words(text), set(), set()
    for item, other in items:
        own = _words(other)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            run = own[i : i + window]
            for at in range(len(words) - len(run) + 1):
                if words[at : at + len(run)] == run:
                    hit |= set(range(at, at + len(run)))
                    found |= {str(item)} - {"None"}
    return len(words), hit, sorted(found)


ITEMS = [(1, prose(1, 30)), (2, "Ünter den Linden"), (10, prose(1, 12)), (3, None), (4, ""), (None, prose(5, 15)), (5, "x"), (5, prose(6, 11))]
TEXTS = [
    None, "", "...", "x", "a x, X x", prose(1, 30), prose(2, 50) + "! " + prose(1, 30).upper() + "\n" + prose(1, 25),
    prose(1, 9), prose(3, 400), "ünter den LINDEN " * 3, "Ünter den Linden", prose(5, 15) + prose(6, 11), prose(4, 30000) + " " + prose(1, 12),
]


@pytest.mark.parametrize("block_bytes", [10, 10**6])
def test_hits_equal_direct_search(spark, block_bytes):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    found = find_benchmark_passages(documents(spark, TEXTS), items, name="n_words", block_bytes=block_bytes, keep=["doc_id"])
    for doc, got in found.collect():
        hit = {w for s in got.hit_spans for w in range(s.first, s.last)}
        assert (got.n_words, hit, got["items"]) == _expected(TEXTS[doc], ITEMS)


def test_empty_tables_and_other_columns(spark):
    none = spark.createDataFrame([], "item_id int, text string")
    docs = documents(spark, TEXTS)
    kept = find_benchmark_passages(docs, none)
    assert kept.columns == [*docs.columns, "overlap"]
    assert kept.where("size(overlap.hit_spans) > 0").count() == 0 and kept.count() == len(TEXTS)
    assert find_benchmark_passages(docs.limit(0), none).count() == 0
