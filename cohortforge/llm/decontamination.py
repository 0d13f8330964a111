"""Find passages of benchmark items in documents by Wu-Manber search.

Texts are compared as words: A-Z lower-cased, every other ASCII character
except digits and letters a separator.  Each run of `window_words` words of
an item is a test string (an item with fewer words is one).  All test strings
are sought at once: a table says for the last `BLOCK` bytes before the search
position how far the position may move without skipping a test string; where
that is zero, the bucket of the same bytes lists the test strings that may
start here, and a direct comparison confirms them.  Test strings are grouped
by length, so a few short ones don't shorten the jumps of the others.  They are
places in the items' text, and both tables are arrays of numbers.

Items are read to the driver in blocks of at most `block_bytes` (one item at
least), and each block is sought in all documents before the next one is
read, so memory doesn't depend on the number of items.  Between blocks only the
hits are kept, by hash of the text.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.texts import free_name, utf8, with_results
from cohortforge.runtime import checkpointed

WINDOW_WORDS = 10
BLOCK_BYTES = 4_000_000
#: Bytes that a shift table looks at, for test strings at least twice as long.
BLOCK = 10

#: Largest shift table; keys that share a place in it share the smaller shift.
MOST_SHIFTS = 1 << 23

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_FIELDS = "n_words bigint, hit_spans array<struct<first:int,last:int>>, items array<string>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class PatternGroup:
    """Shift table and buckets of test strings of similar length, which are `starts` and `ends` in `text`."""

    def __init__(self, text: bytes, starts: np.ndarray, ends: np.ndarray, numbers: np.ndarray):
        self.span = int((ends - starts).min())
        self.block = min(BLOCK, max(1, self.span // 2))
        self.jump = min(255, self.span - self.block + 1)
        keys = np.fromiter((crc32(text[i : i + self.block]) for i in range(len(text))), np.uint32, len(text))
        self.mask = min(MOST_SHIFTS, 1 << (8 * min(len(text), len(starts) * self.jump)).bit_length()) - 1
        shifts = np.full(self.mask + 1, self.jump, np.uint8)
        for shift in range(self.jump - 1, -1, -1):  # the smallest shift of a key is written last
            shifts[keys[starts + (self.span - shift - self.block)] & self.mask] = shift
        self.shifts = shifts.tobytes()
        suffixes = keys[starts + (self.span - self.block)]
        order = np.argsort(suffixes, kind="stable")
        self.suffixes, self.numbers = suffixes[order], numbers[order]

    def find(self, text: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """(start, numbers of the test strings that may start there), by start."""
        at, end, block, shifts, mask, suffixes = self.span, len(text), self.block, self.shifts, self.mask, memoryview(self.suffixes)
        while at <= end:
            key = crc32(text[at - block : at])
            step = shifts[key & mask]
            if not step:
                first = bisect_left(suffixes, key)
                last = bisect_right(suffixes, key, first)
                if first < last:
                    yield at - self.span, self.numbers[first:last]
                step = 1
            at += step


class BenchmarkPassages:
    """The windows of some items, ready to be sought in documents."""

    def __init__(self, items: list[tuple[str | None, bytes]], window_words: int):
        self.names = [item for item, _ in items]
        texts, starts, ends, owners, size = [], [], [], [], 0
        for number, (_, text) in enumerate(items):
            if words := words_of(text):
                text = b" %b " % b" ".join(words)
                spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32) + size
                length = min(window_words, len(words))
                starts.append(spaces[:-length])
                ends.append(spaces[length:] + 1)
                owners.append(np.full(len(starts[-1]), number))
                texts.append(text)
                size += len(text)
        self.text, self.groups = b"".join(texts), []
        if not texts:
            return
        starts, ends, owners = (np.concatenate(x).astype(np.uint32) for x in (starts, ends, owners))
        # Equal windows are sought once, for all the items that hold them.
        digests = b"".join(blake2b(self.text[a:b], digest_size=16).digest() for a, b in zip(starts, ends))
        high, low = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        order = np.lexsort((low, high))
        new = np.append(True, (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0))
        self.owners, self.owners_from = owners[order], np.append(np.flatnonzero(new), len(order)).astype(np.uint32)
        self.starts, self.ends = starts[order][new], ends[order][new]
        sizes = np.frexp(self.ends - self.starts)[1]
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size).astype(np.uint32)
            self.groups.append(PatternGroup(self.text, self.starts[own], self.ends[own], own))

    def search(self, words: list[bytes]) -> tuple[set[tuple[int, int]], set[str]]:
        """Word ranges (end exclusive) that a window covers, and the items whose windows occur."""
        text = b" %b " % b" ".join(words)
        spans, windows = set(), set()
        for group in self.groups:
            seen = word = 0
            for start, numbers in group.find(text):
                for number in numbers.tolist():
                    pattern = self.text[self.starts[number] : self.ends[number]]
                    if text.startswith(pattern, start):
                        word += text.count(b" ", seen, start)
                        seen = start
                        spans.add((word, word + pattern.count(b" ") - 1))
                        windows.add(number)
        owners = {o for w in windows for o in self.owners[self.owners_from[w] : self.owners_from[w + 1]].tolist()}
        return spans, {self.names[o] for o in owners} - {None}


def merged(spans) -> list[tuple[int, int]]:
    """Overlapping or touching ranges joined, in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _item_blocks(benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int) -> Iterator[list]:
    block, size = [], 0
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("binary")).where(
        F.col(text_col).isNotNull()
    )
    for item, text in rows.toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item, bytes(text)))
        size += len(text)
    yield block


def _searched(
    documents: DataFrame, text_col: str, block: list, window_words: int, name: str, keep: list[str], earlier: str | None = None
) -> DataFrame:
    """The hits of a block of items, with those that the column `earlier` holds."""
    passages = documents.sparkSession.sparkContext.broadcast(BenchmarkPassages(block, window_words))

    def start():
        def search(texts, before=None):
            counts, spans, items = [], [], []
            past = [None] * len(texts) if before is None else before.to_pylist()
            for text, old in zip(utf8(texts), past):
                words = words_of(text)
                hits, found = passages.value.search(words)
                if old:
                    hits |= {(s["first"], s["last"]) for s in old["hit_spans"]}
                    found |= set(old["items"])
                counts.append(len(words))
                spans.append([{"first": a, "last": b} for a, b in merged(hits)])
                items.append(sorted(found))
            return [counts, spans, items]

        return search

    return with_results(documents, [text_col] + [earlier] * bool(earlier), start, _FIELDS, name, keep)


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    name: str = "overlap",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    keep: list[str] | None = None,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Documents with a struct `name`: n_words, hit_spans (ranges of word
    numbers, end exclusive, that lie in an occurrence of a benchmark window)
    and items (sorted ids of the items concerned).

    Null and empty texts have no words and no hits; so has every document if
    the benchmark is empty.  Items with equal text or a repeated id are each
    reported once; an item without an id marks words but isn't listed.
    """
    keep = list(documents.columns if keep is None else keep)
    blocks = _item_blocks(benchmark, item_col, item_text_col, block_bytes)
    block, earlier = next(blocks), []
    while (following := next(blocks, None)) is not None:
        texts = documents.select(F.col(text_col).alias("text")).where("text is not null")
        found = _searched(texts, "text", block, window_words, "found", ["text"]).where("size(found.hit_spans) > 0")
        hits = found.select(F.sha2("text", 256).alias("hash"), "found.hit_spans", "found.items").dropDuplicates(["hash"])
        earlier.append(checkpointed(hits, "benchmark_hits"))
        block = following
    if not earlier:
        return _searched(documents, text_col, block, window_words, name, keep)
    hits = reduce(DataFrame.unionByName, earlier).groupBy("hash").agg(
        F.struct(*[F.flatten(F.collect_list(c)).alias(c) for c in ("hit_spans", "items")]).alias("hits")
    )
    before, hashed = free_name(documents, "earlier_hits"), F.sha2(documents[text_col], 256)
    joined = documents.join(hits, hashed == hits["hash"], "left").select(*[documents[c] for c in documents.columns], hits["hits"].alias(before))
    return _searched(joined, text_col, block, window_words, name, keep, before)
