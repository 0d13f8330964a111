"""Remove long word sequences that documents with smaller ids also have.

The suffixes of all texts are split by the words that follow their trigger,
see `repeats`; a group whose suffixes all differ in that prefix has no repeat
deep enough and is dropped, the others are compared over the whole window.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.repeats import LAST_ID, covered, repeated_windows
from cohortforge.llm.texts import utf8, with_results

WINDOW, PREFIX = 50, 8


def _units(texts):
    import xxhash

    digest = xxhash.xxh3_64_intdigest
    for text in utf8(texts):
        words = text.split()
        yield np.fromiter(map(digest, words), np.uint64, len(words))


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: id, n_words, n_removed, kept (words left, joined by a space) and kept_sha256.

    Words are split at ASCII white space and compared unchanged.  A word goes if
    it lies in a run of `window` words that also occurs in a text with a smaller
    id.  Null texts have no words; null ids come last.  Rows that share an id
    are not compared with each other.
    """
    rows = repeated_windows(documents, _units, window, PREFIX, False, id_col, text_col)

    def start():
        def cut(texts, spans):
            out = [[] for _ in range(4)]
            for text, own in zip(utf8(texts), spans.to_pylist()):
                words = text.split()
                ends = [0, *[x for run in covered(own, window) for x in run], len(words)]
                left = [w for a, b in zip(ends[::2], ends[1::2]) for w in words[a:b]]
                kept = b" ".join(left)
                for column, value in zip(out, (len(words), len(words) - len(left), kept.decode(), hashlib.sha256(kept).hexdigest())):
                    column.append(value)
            return out

        return cut

    fields = "n_words bigint, n_removed bigint, kept string, kept_sha256 string"
    cut = with_results(rows, ["text", "spans"], start, fields, "cut", ["doc"])
    return cut.select(F.nullif("doc", F.lit(LAST_ID)).alias(id_col), "cut.*")
