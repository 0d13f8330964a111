"""Which runs of `window` units (bytes or words) also start in an earlier document.

Texts are parsed into phrases as in prefix-free parsing.  A place triggers
where the rolling hash of its next few units is the least within a window, so
every window has exactly one trigger, and equal windows have equal ones.  The
windows with the same trigger form a phrase; neighbouring phrases overlap by a
window less one unit, so each window lies in one phrase.

Spark sorts the phrases of all documents by trigger and content.  In this
order equal phrases are neighbours: all but the one in the first document hold
repeated windows only.  Where phrases share a trigger but differ, as at the
edges of a copied passage, their windows are sorted in the same way.  All else
is unique and is never looked at again.

Order matters only up to equality, so hashes stand for the strings: 128 bits for
a phrase, 96 for a window.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.texts import with_results
from cohortforge.runtime import checkpointed

_BASE = 0x9E3779B97F4A7C15
#: Base of a second hash, of which 32 bits confirm that two windows are equal.
_CHECK_BASE = 0xC2B2AE3D27D4EB4F
_POWERS: dict[int, np.ndarray] = {}
#: Place and number of windows of a span share one number: the lowest bits hold the number and a mark.
_SHIFT, _KNOWN, _COUNT = 9, 256, 255
LAST_ID = (1 << 63) - 1
#: Most spans of one phrase that are kept between batches.
_WAITING = 1 << 20
#: The highest bits of a span hold part of the text's hash, which tells texts with one id apart.
_MARK_SHIFT, _MARK_BITS = 41, 22


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 14), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = have = np.multiply.accumulate(steps)
    return have[:n]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class Runs:
    """Hashes of runs of units, from sums that are made once per text."""

    def __init__(self, units: np.ndarray, base: int = _BASE):
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * _powers(base, len(units)), out=self.sums[1:])
        self.scale = _powers(pow(base, -1, 1 << 64), len(units) + 1)

    def hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[last] - self.sums[first]) * self.scale[first])

    def all_hashes(self, size: int) -> np.ndarray:
        return _mixed((self.sums[size:] - self.sums[:-size]) * self.scale[: len(self.sums) - size])


def _least_in(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def phrases(units: np.ndarray, window: int, gram: int, within: bool):
    """Trigger hash, content hash and span of each phrase of one text.

    With `within`, windows that start earlier in the same text come as spans
    of their own, marked as known repeats.
    """
    if len(units) < window:
        return (np.empty(0, np.uint64),) * 3
    runs = Runs(units)
    grams = runs.all_hashes(gram)
    places = np.arange(len(grams), dtype=np.uint64)
    low = np.uint64(0xFFFFFFFF)
    trigger = (_least_in((grams & ~low) | places, window - gram + 1) & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
    count = np.diff(np.append(first, len(trigger)))
    keys = grams[trigger[first]]
    shape = ((trigger[first] - first) * 512 + count).astype(np.uint64)
    content = _mixed(runs.hashes(first, first + count - 1 + window) + shape)
    spans = (first << _SHIFT) | count
    if within:
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        if same.any():
            again = np.zeros(len(keys), bool)
            again[order[1:][same]] = again[order[:-1][same]] = True
            starts = _places(spans[again])
            windows = runs.hashes(starts, starts + window)
            repeated = np.ones(len(starts), bool)
            repeated[np.unique(windows, return_index=True)[1]] = False
            starts, number = _runs(starts[repeated])
            extra = (starts << _SHIFT) | _KNOWN | number
            zeros = np.zeros(len(starts), np.uint64)
            keys = np.concatenate([keys, zeros])
            content, spans = np.concatenate([content, zeros]), np.concatenate([spans, extra])
    return keys, content, spans


def _runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and length of runs of neighbouring places, of at most `_COUNT` each."""
    new = np.concatenate([[True], places[1:] != places[:-1] + 1])[: len(places)]
    starts = np.flatnonzero(new)
    within = np.arange(len(places)) - np.repeat(starts, np.diff(np.append(starts, len(places))))
    starts = np.flatnonzero(within % _COUNT == 0)
    return places[starts], np.diff(np.append(starts, len(places)))


def _settle(keys: np.ndarray, content: np.ndarray, spans: np.ndarray, docs: np.ndarray) -> None:
    """Mark, in place, phrases that an earlier document of the same batch has as known repeats.

    A common phrase so reaches the sort once a batch, not once a document.
    Known repeats need no partner and are dealt out by document.
    """
    order = np.lexsort((docs, content, keys))
    k, c, d = keys[order], content[order], docs[order]
    new = np.concatenate([[True], (k[1:] != k[:-1]) | (c[1:] != c[:-1])])[: len(order)]
    first = d[np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else d
    spans[order[d > first]] |= _KNOWN
    known = (spans & _KNOWN) > 0
    keys[known], content[known] = _mixed(docs[known].view(np.uint64)).view(np.int64), 0


def _places(spans: np.ndarray) -> np.ndarray:
    """Every window start in the spans."""
    first, count = spans >> _SHIFT, spans & _COUNT
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - count), count)


def _later_copies(batches):
    """From rows sorted by trigger, content and document: spans repeated from an
    earlier document (open false), and, where different phrases share a trigger,
    all of each one's first document (open true), which may hold a phrase more than once.

    Spans of the last phrase wait for the next batch to show whether its trigger
    is shared.  If more than `_WAITING` wait, they are given out as if it were,
    which costs a comparison but changes no result."""
    held, waiting = None, []  # the last phrase: trigger, content, first document, whether its spans are given out
    for batch in batches:
        key, content, doc, span = (c.to_numpy() for c in batch.columns)
        if not len(key):
            continue
        new = np.concatenate([[held is None or (key[0], content[0]) != held[:2]], (key[1:] != key[:-1]) | (content[1:] != content[:-1])])
        starts = np.flatnonzero(new)
        group = np.cumsum(new)  # 0 goes on with the last phrase of the batch before
        firsts = np.concatenate([[held[2] if held else 0], doc[starts]])
        copied = (doc > firsts[group]) | ((span & _KNOWN) > 0)
        triggers = np.concatenate([[held[0] if held else 0], key[starts]])
        alike = triggers[1:] == triggers[:-1]
        if held is None:
            alike[0] = False
        shared = np.concatenate([[held is not None and held[3]], alike])
        shared[:-1] |= alike
        last = span[~copied & (group == len(starts))]
        shared[-1] |= len(last) + (0 if len(starts) else sum(map(len, waiting))) > _WAITING
        opened = ~copied & shared[group]
        before = np.concatenate([np.empty(0, np.int64), *waiting]) if shared[0] else np.empty(0, np.int64)
        if shared[0] or len(starts):
            waiting = []
        if not shared[-1]:
            waiting.append(last)
        docs = np.concatenate([doc[copied], np.full(len(before), firsts[0]), doc[opened]])
        spans = np.concatenate([span[copied], before, span[opened]])
        held = (key[-1], content[-1], firsts[-1], bool(shared[-1]))
        marks = np.arange(len(docs)) >= int(copied.sum())
        yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(spans), pa.array(marks)], ["doc", "span", "open"])


def _sorted_copies(rows: DataFrame) -> DataFrame:
    columns = ["key", "content", "doc", "span"]
    dealt = rows.select(*columns).repartition("key").sortWithinPartitions("key", "content", "doc")
    return dealt.mapInArrow(_later_copies, "doc bigint, span bigint, open boolean")


def _marked(rows: DataFrame) -> DataFrame:
    return rows.withColumn("span", F.col("span").bitwiseOR(F.shiftleft("mark", _MARK_SHIFT)))


def _by_text(rows: DataFrame) -> DataFrame:
    """The spans of each text, at most one for each of its places."""
    span = F.col("span").bitwiseAND((1 << _MARK_SHIFT) - 1)
    return rows.groupBy("doc", F.shiftright("span", _MARK_SHIFT).alias("mark")).agg(F.collect_list(span).alias("spans"))


def repeated_windows(
    documents: DataFrame, units_of: Callable, window: int, gram: int, within: bool, id_col: str, text_col: str
) -> DataFrame:
    """Rows of order, text and spans: the windows of each text that start earlier.

    order is the id, or the largest number where that is null; spans come from
    `units_of`, which turns an Arrow array of texts into arrays of hashed units.
    Only smaller ids count as earlier (with `within`, also earlier places of the
    same text), so rows that share an id don't affect each other.
    """
    texts = documents.select(
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(LAST_ID)).alias("doc"),
        F.xxhash64(text_col).bitwiseAND((1 << _MARK_BITS) - 1).alias("mark"),
        F.col(text_col).alias("text"),
    )

    def parse():
        def run(column, docs):
            made = [phrases(u, window, gram, within) for u in units_of(column)]
            lengths = [len(m[0]) for m in made]
            offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
            parts = [np.concatenate([m[i] for m in made]).astype(np.uint64).view(np.int64) for i in range(3)]
            _settle(*parts, np.repeat(docs.to_numpy(), lengths))
            rows = pa.StructArray.from_arrays([pa.array(p) for p in parts], ["key", "content", "span"])
            return [pa.ListArray.from_arrays(offsets, rows)]

        return run

    def compare():
        def run(column, spans):
            made = []
            for units, own in zip(units_of(column), spans.to_pylist()):
                starts = _places(np.array(own, np.int64))
                check = Runs(units, _CHECK_BASE).hashes(starts, starts + window) >> np.uint64(32)
                made.append((Runs(units).hashes(starts, starts + window), check, (starts << _SHIFT) | 1))
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(m[0]) for m in made])]), pa.int32())
            parts = [np.concatenate([m[i].astype(np.uint64) for m in made]).view(np.int64) for i in range(3)]
            return [pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(p) for p in parts], ["key", "content", "span"]))]

        return run

    fields = "rows array<struct<key:bigint,content:bigint,span:bigint>>"
    parsed = with_results(texts, ["text", "doc"], parse, fields, "parse", ["doc", "mark"])
    parsed = _marked(parsed.select("doc", "mark", F.inline("parse.rows")))
    copies = checkpointed(_sorted_copies(parsed), "phrases")
    asked = texts.join(_by_text(copies.where("open")), ["doc", "mark"])
    edges = with_results(asked, ["text", "spans"], compare, fields, "edge", ["doc", "mark"])
    edges = _marked(edges.select("doc", "mark", F.inline("edge.rows")))
    found = copies.where("not open").unionByName(_sorted_copies(edges).where("not open"))
    return texts.join(_by_text(found), ["doc", "mark"], "left")


def covered(spans: list[int] | None, window: int) -> list[tuple[int, int]]:
    """Ranges of units, end exclusive, that the windows of the spans cover; apart and in order."""
    out: list[tuple[int, int]] = []
    for span in sorted(spans or ()):
        first = span >> _SHIFT
        last = first + (span & _COUNT) - 1 + window
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out
