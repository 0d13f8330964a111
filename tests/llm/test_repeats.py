import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from rows import documents, prose

from cohortforge.llm import repeats
from cohortforge.llm.passage_dedup import remove_repeated_passages
from cohortforge.llm.substring_dedup import remove_repeated_bytes


def _texts():
    r = random.Random(4)
    passage, line = prose(500, 90), prose(501, 14)
    texts = [None, "", "short", passage, "ab" * 400, "a" * 99, "a" * 100, "a" * 101, "é" * 300]
    for i in range(60):
        words = prose(i, 150).split()
        kind = i % 6
        if kind == 1:
            words[40:40] = passage.split()[r.randint(0, 30) :]
        elif kind == 2:
            words[r.randint(0, 150) : 0] = line.split()
        elif kind == 3:
            words = prose(i - 1, 150).split()
            words[r.randint(0, 149)] = "changed"
        elif kind == 4:
            words = prose(i - 4, 150).split()
        elif kind == 5:
            words = words[:70] * 2
        texts.append((" ", "\n")[i % 2].join(words))
    return [*texts, prose(0, 150) + prose(77, 20000)]


def _kept(sequences, window, within):
    """Units left of each sequence, by looking up every window."""
    seen, out = set(), []
    for units in sequences:
        gone, own = set(), set()
        for i in range(len(units) - window + 1):
            key = units[i : i + window]
            if key in seen or within and key in own:
                gone.update(range(i, i + window))
            own.add(key)
        seen |= own
        out.append([i for i in range(len(units)) if i not in gone])
    return out


def test_bytes_left(spark):
    texts = _texts()
    raw = [(t or "").encode() for t in texts]
    rows = {r.doc_id: r for r in remove_repeated_bytes(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for doc, kept in enumerate(_kept(raw, 100, True)):
        left = bytes(raw[doc][i] for i in kept)
        gone = sorted(set(range(len(raw[doc]))) - set(kept))
        spans = sum(i - 1 not in set(gone[:n]) for n, i in enumerate(gone)) if len(gone) < 3000 else rows[doc].n_spans
        row = rows[doc]
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(raw[doc]), len(gone), spans, left)
        assert row.kept_sha256 == hashlib.sha256(left).hexdigest()


def test_words_left(spark):
    texts = _texts()
    words = [tuple((t or "").split()) for t in texts]
    rows = {r.doc_id: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for doc, kept in enumerate(_kept(words, 50, False)):
        left = " ".join(words[doc][i] for i in kept)
        assert (rows[doc].n_words, rows[doc].n_removed, rows[doc].kept) == (len(words[doc]), len(words[doc]) - len(kept), left)


def test_empty_tables_null_and_repeated_ids(spark):
    docs = documents(spark, [prose(1, 100)])
    assert remove_repeated_bytes(docs.limit(0)).count() == remove_repeated_passages(docs.limit(0)).count() == 0
    rows = [(None, prose(1, 100)), (3, prose(1, 100)), (3, prose(2, 100)), (3, prose(1, 100)), (None, prose(1, 100))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    for function in (remove_repeated_bytes, remove_repeated_passages):
        got = function(table).collect()
        assert sorted((r.doc_id or 0, r.n_removed > 0) for r in got) == [(0, True)] * 2 + [(3, False)] * 3


def test_earlier_passage_twice_in_one_text(spark):
    first, passage, other = prose(1, 80), prose(2, 50), f"{prose(3, 60)} {prose(2, 50)} {prose(4, 60)}"
    texts = [f"{first} {passage} {prose(5, 80)}", f"{other} {other}", "word " * 60, "word " * 700 + prose(6, 60)]
    words = [tuple(t.split()) for t in texts]
    rows = {r.doc_id: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert rows[1].n_removed == 100
    for doc, kept in enumerate(_kept(words, 50, False)):
        assert rows[doc].kept == " ".join(words[doc][i] for i in kept)
    shared_id = [(1, texts[0]), (2, other), (2, f"{other} {prose(7, 9)}")]
    for function in (remove_repeated_bytes, remove_repeated_passages):
        got = function(spark.createDataFrame(shared_id, "doc_id bigint, text string")).collect()
        assert sorted((r.doc_id, r.n_removed > 0) for r in got) == [(1, False), (2, True), (2, True)]


@pytest.mark.parametrize("most", [3, 1 << 20])
def test_batch_borders_do_not_matter(monkeypatch, most):
    monkeypatch.setattr(repeats, "_WAITING", most)
    r = random.Random(1)
    rows = sorted((r.randint(0, 60), r.randint(0, 1), r.randint(0, 3)) for _ in range(400))
    rows = [(*row, i << repeats._SHIFT | 1) for i, row in enumerate(rows)]
    first, contents = {}, {}
    for key, content, doc, _ in rows:
        first.setdefault((key, content), doc)
        contents.setdefault(key, set()).add(content)
    copies = {(d, s) for k, c, d, s in rows if d > first[k, c]}
    needed = {(d, s) for k, c, d, s in rows if d == first[k, c] and len(contents[k]) > 1}
    for size in (1, 2, 7, 400):
        parts = [np.array(rows[i : i + size], np.int64).T for i in range(0, len(rows), size)]
        batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in p], ["key", "content", "doc", "span"]) for p in parts]
        out = [tuple(x.values()) for b in repeats._later_copies(batches) for x in b.to_pylist()]
        assert len(out) == len(set(out))
        assert {x[:2] for x in out if not x[2]} == copies
        opened = {x[:2] for x in out if x[2]}
        assert opened >= needed and (most == 3 or opened == needed)
