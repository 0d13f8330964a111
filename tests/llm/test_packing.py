import os
import zlib
from collections import defaultdict

import pytest
from rows import documents, prose

from cohortforge.llm.packing import best_fit, packing_plan, tokenised_pieces


def test_plan_is_best_fit_decreasing():
    counts = {7: 3, 5: 4, 3: 10, 2: 5, 10: 1, 1: 2}
    free = []
    for length in sorted((x for x, n in counts.items() for _ in range(n)), reverse=True):
        fits = [i for i, room in enumerate(free) if room >= length]
        if not fits:
            free.append(10)
            fits = [len(free) - 1]
        free[min(fits, key=lambda i: free[i])] -= length
    used = defaultdict(int)
    for length, _, number, first, _ in packing_plan(counts, 10):
        for s in range(first, first + number):
            used[s] += length
    assert sorted(used.values()) == sorted(10 - room for room in free)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_pieces_restore_documents(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " ", "It's  GROßE 12,5 e\u0301 İ\tx\u00a0y <|endoftext|>", prose(1, 3000), *[prose(i, i % 40) for i in range(300)], *["same text"] * 50]
    pieces = tokenised_pieces(documents(spark, texts), file, with_ids=True)
    assert tokenised_pieces(documents(spark, texts), file).exceptAll(pieces.drop("ids")).count() == 0
    rows = best_fit(pieces, ["doc_id", "piece", "ids_crc32"]).collect()
    tokenizer, by_doc, by_sequence = Tokenizer.from_file(file), defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        at = 0
        for n, r in enumerate(sorted(by_doc[doc], key=lambda r: r.piece)):
            part = ids[at : at + 2048]
            assert (r.piece, r.start, r.length) == (n, at, len(part)) and r.ids == part
            assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
            at += len(part)
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= total // 2048 + 2
    assert best_fit(pieces.limit(0), ["doc_id", "piece", "ids_crc32"]).count() == 0
