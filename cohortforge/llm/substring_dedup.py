"""Remove long byte strings that a corpus has had before, by prefix-free parsing.

See `repeats` for the parsing.  Triggers are rolling hashes of `GRAM` bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.repeats import LAST_ID, covered, repeated_windows
from cohortforge.llm.texts import utf8, with_results

WINDOW, GRAM = 100, 48
_BYTES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)


def _units(texts):
    return (_BYTES[np.frombuffer(text, np.uint8)] for text in utf8(texts))


def remove_repeated_bytes(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans, kept (the bytes left) and kept_sha256.

    A byte goes if it lies in a string of `window` bytes (at most 255 windows to
    a phrase, so up to 270) that also starts earlier in the same text or in one
    with a smaller id.  Null texts count as empty; null ids come last.  Rows
    that share an id are not compared with each other.
    """
    rows = repeated_windows(documents, _units, window, GRAM, True, id_col, text_col)

    def start():
        def cut(texts, spans):
            out = [[] for _ in range(5)]
            for text, own in zip(utf8(texts), spans.to_pylist()):
                runs = covered(own, window)
                ends = [0, *[x for run in runs for x in run], len(text)]
                kept = b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))
                for column, value in zip(out, (len(text), len(text) - len(kept), len(runs), kept, hashlib.sha256(kept).hexdigest())):
                    column.append(value)
            return out

        return cut

    fields = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string"
    cut = with_results(rows, ["text", "spans"], start, fields, "cut", ["doc"])
    return cut.select(F.nullif("doc", F.lit(LAST_ID)).alias(id_col), "cut.*")
