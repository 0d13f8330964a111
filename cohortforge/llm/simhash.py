"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each set if it is set in over half of the hashes of
the text's word shingles.  To find fingerprints that differ in at most
`max_distance` bits, the bits are cut into blocks: such a pair agrees fully on
some `SHARED` of `max_distance + SHARED` blocks, so only fingerprints with an
equal choice of blocks are compared.  The comparison is bit-sliced: 64
fingerprints form a tile that holds, for each bit position, one word with that
bit of all of them.  Exclusive-or with a query's bit gives 64 differences at
once, carry-save counters add them up, and a tile is left as soon as all its
distances exceed the radius.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.llm.components import connected_components
from cohortforge.llm.texts import free_name, utf8, with_results
from cohortforge.runtime import checkpointed

SHINGLE_WORDS, MAX_DISTANCE, HASH_SEED = 3, 2, 42
SHARED = 3
#: Comparisons of a fingerprint with a tile that are made at once.
CHUNK = 1 << 16
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text, A-Z lower-cased and split at ASCII white space; 0 without words.

    Repeated shingles count each time; a text shorter than a shingle is one.
    """
    import xxhash

    words = text.translate(_LOWER).split()
    if not words:
        return 0
    runs = zip(*[words[i:] for i in range(min(shingle_words, len(words)))])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), HASH_SEED) for run in runs], np.uint64)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def with_fingerprints(
    documents: DataFrame, name: str, text_col: str = "text", keep: list[str] | None = None, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Documents with a struct `name` whose field bits is the fingerprint as a signed long."""

    def start():
        def run(texts):
            values = np.array([fingerprint(x, shingle_words) for x in utf8(texts)], np.uint64)
            return [pa.array(values.view(np.int64))]

        return run

    return with_results(documents, [text_col], start, "bits bigint", name, keep)


def close_lanes(prints: np.ndarray, tiles: np.ndarray, query: np.ndarray, tile: np.ndarray, radius: int) -> np.ndarray:
    """For each (query, tile) a word that marks the tile's fingerprints within `radius` bits.

    `tiles` has 64 fingerprints a row; `query` numbers `prints`, `tile` numbers rows of `tiles`.
    """
    lanes = np.arange(64, dtype=np.uint64)
    planes = np.stack([np.bitwise_or.reduce(((tiles >> b) & np.uint64(1)) << lanes, axis=1) for b in lanes])
    levels = max(1, int(radius + 1).bit_length())
    out = np.zeros(len(query), np.uint64)
    alive = np.arange(len(query))
    sums = [np.zeros(len(query), np.uint64) for _ in range(levels)]
    over = np.zeros(len(query), np.uint64)
    for b in range(64):
        ones = np.uint64(0) - ((prints[query[alive]] >> np.uint64(b)) & np.uint64(1))
        carry = planes[b][tile[alive]] ^ ones
        for level in range(levels):
            carry, sums[level] = sums[level] & carry, sums[level] ^ carry
        over |= carry
        if b % 8 == 7:
            over |= _above(sums, radius)
            going = over != np.uint64(0xFFFFFFFFFFFFFFFF)
            alive, over, sums = alive[going], over[going], [s[going] for s in sums]
    out[alive] = ~over
    return out


def _above(sums: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose count, given by its binary digits, exceeds the radius."""
    above, equal = np.zeros_like(sums[0]), ~np.zeros_like(sums[0])
    for level in reversed(range(len(sums))):
        if radius >> level & 1:
            equal &= sums[level]
        else:
            above |= equal & sums[level]
            equal &= ~sums[level]
    return above


def _union(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of a[i] and b[i]; afterwards each member's parent is its root."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(parent, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (parent != parent[parent]).any():
            parent[:] = parent[parent]


def links_in_groups(groups: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a group that are within the radius.

    `groups` is sorted.  Each linked fingerprint gets one link, to the first of
    its connected set, so a group of n gives fewer than n links.
    """
    starts = np.nonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))[0]
    sizes = np.diff(np.append(starts, len(groups)))
    starts, sizes = starts[sizes > 1], sizes[sizes > 1]
    parent = np.arange(len(groups))
    if not len(starts):
        return prints[:0], prints[:0]
    tiles_of = -(-sizes // 64)
    first_tile = np.cumsum(tiles_of) - tiles_of
    within = np.arange(tiles_of.sum()) - np.repeat(first_tile, tiles_of)
    lanes = np.repeat(starts, tiles_of)[:, None] + within[:, None] * 64 + np.arange(64)
    ends = np.repeat(starts + sizes, tiles_of)[:, None]
    real = lanes < ends
    lanes = np.minimum(lanes, ends - 1)
    row = np.repeat(np.arange(len(starts)), sizes)
    member = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[row]
    # A member meets its own tile and the later ones of its group.
    own = (member - starts[row]) // 64
    count = tiles_of[row] - own
    ends_at = np.cumsum(count)
    for lo in range(0, int(ends_at[-1]), CHUNK):
        pair = np.arange(lo, min(lo + CHUNK, int(ends_at[-1])))
        m = np.searchsorted(ends_at, pair, side="right")
        tile = first_tile[row[m]] + own[m] + pair - (ends_at[m] - count[m])
        used, place = np.unique(tile, return_inverse=True)
        marks = close_lanes(prints, prints[lanes[used]], member[m], place, radius)
        hit = np.nonzero(marks)[0]
        near = (marks[hit, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1) > 0
        near &= real[tile[hit]]
        i, lane = np.nonzero(near)
        _union(parent, member[m[hit[i]]], lanes[tile[hit[i]], lane])
    linked = np.nonzero(parent != np.arange(len(parent)))[0]
    return prints[linked], prints[parent[linked]]


def _block_masks(max_distance: int) -> list[int]:
    edges = np.linspace(0, 64, max_distance + SHARED + 1).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(blocks, SHARED)]


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column bits) that join all within the distance."""
    signed = [m - (1 << 64) if m >> 63 else m for m in _block_masks(max_distance)]
    keys = F.array(*[F.struct(F.lit(i).alias("t"), F.col("bits").bitwiseAND(F.lit(m)).alias("k")) for i, m in enumerate(signed)])
    rows = prints.select("bits", F.explode(keys).alias("_k")).select(F.xxhash64("_k.t", "_k.k").alias("g"), "bits")
    dealt = rows.repartition("g").sortWithinPartitions("g")

    def compare(batches):
        rest_g, rest_p = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            g = np.concatenate([rest_g, batch.column(0).to_numpy()])
            p = np.concatenate([rest_p, batch.column(1).to_numpy().view(np.uint64)])
            cut = int(np.searchsorted(g, g[-1])) if len(g) else 0
            yield from linked(g[:cut], p[:cut])
            rest_g, rest_p = g[cut:], p[cut:]
        yield from linked(rest_g, rest_p)

    def linked(g, p):
        if len(g):
            a, b = links_in_groups(g, p, max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return dealt.mapInArrow(compare, "a bigint, b bigint")


def _marks(documents: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Written table of id, text hash and fingerprint of each row."""
    rows = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    marks = with_fingerprints(rows, "print", "text", ["id", "text_hash"], shingle_words)
    return checkpointed(marks.select("id", "text_hash", "print.bits"), "fingerprints")


def _first_of_each(marks: DataFrame, max_distance: int) -> DataFrame:
    """(bits, first) of every fingerprint; first is the row of its component with
    the smallest id (nulls last), then text hash."""
    key = F.struct(F.col("id").isNull().alias("unknown"), "id", "text_hash")
    least = marks.groupBy("bits").agg(F.min(key).alias("least"))
    sets = connected_components(fingerprint_links(least.select("bits"), max_distance))
    joined = least.join(sets.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )
    first = joined.groupBy("component").agg(F.min("least").alias("first"))
    return joined.select("bits", "component").join(first, "component").select("bits", "first")


def near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document: its id, fingerprint (16 hexadecimal digits) and component_id.

    component_id is the smallest id that chains of fingerprints within
    `max_distance` bits reach, null if all those ids are null.  Documents
    without words share fingerprint zero and are linked like any others.  Rows
    with equal ids each get a row.
    """
    marks = _marks(documents, id_col, text_col, shingle_words)
    return marks.join(_first_of_each(marks, max_distance), "bits").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )


def keep_one_of_each(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One document of each component, that with the smallest id; columns as given.

    Of rows that share that id the one with the least text hash stays, and one
    of several that are equal in both.
    """
    marks = _marks(documents, id_col, text_col, shingle_words)
    first = _first_of_each(marks, max_distance).select("first.id", "first.text_hash").distinct()
    id_, hash_, place = (free_name(documents, c) for c in ("first_id", "first_hash", "place"))
    rows = documents.withColumn(hash_, F.xxhash64(documents[text_col]))
    first = first.select(F.col("id").alias(id_), F.col("text_hash").alias(f"{hash_}_"))
    kept = rows.join(first, rows[id_col].eqNullSafe(first[id_]) & (rows[hash_] == first[f"{hash_}_"]), "left_semi")
    # Only repeats of one row meet in a window; each is numbered, none is gathered.
    alike = Window.partitionBy(id_col, hash_).orderBy(hash_)
    return kept.withColumn(place, F.row_number().over(alike)).where(F.col(place) == 1).drop(place, hash_)
