"""Pack tokenised documents into training sequences by best fit.

Documents are tokenised, end with a separator, and are cut only if they are
longer than a sequence.  The pieces are sorted by length and ranked among
those of equal length.  Gaps, the free ends of sequences, are kept sorted by
size.  Round by round the longest pieces still waiting look up their successor,
the smallest gap that holds them; where several want the same gap the rank
decides, gaps shrink, and what is left opens new sequences.

Pieces of one length are interchangeable, and so are gaps of one size.  A
round therefore handles runs, ranges of ranks matched with ranges of
sequences, and there are at most a few for each length whatever the number of
documents.  The runs form a small plan; one join applies it to the pieces.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.llm.texts import free_name, strings, with_results
from cohortforge.runtime import checkpointed

SEQUENCE_TOKENS, SEPARATOR = 2048, 0
#: Words whose ids a task remembers; a word takes about 200 bytes.
REMEMBERED_WORDS = 300_000
#: Texts held as Python strings at once.
TEXTS_AT_ONCE = 256
_LETTERS = "".join(c for c in map(chr, range(0x41, 0x100)) if c.isalpha() and c not in "ªµº")
_PLAIN = re.compile(f"([{_LETTERS}]+)([.,;:!?]*)")
#: Parts that pieces of equal length are ranked in, so that a frequent length needs no single task.
RANK_PARTS = 256


class WordIds(dict):
    """Token ids of words, as little-endian unsigned 32-bit numbers, looked up once each.

    Holds for tokenizers whose tokens never cross white space and that drop it.
    Words of Latin letters skip the tokenizer's text preparation, which for them
    only replaces letter by letter, if a trial shows that this gives its ids.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.letters = {}
        if tokenizer.pre_tokenizer and tokenizer.normalizer:
            for c in _LETTERS:
                parts = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(c))
                self.letters[ord(c)] = "".join(p for p, _ in parts)
        trial = _LETTERS[::3] + _LETTERS[1::3]
        self.direct = self._letters_only(trial) == self._encoded(trial)

    def _letters_only(self, word: str) -> bytes:
        tokens = self.tokenizer.model.tokenize(word.translate(self.letters))
        return b"".join([t.id.to_bytes(4, "little") for t in tokens])

    def _encoded(self, word: str) -> bytes:
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids if word else []
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        plain = _PLAIN.fullmatch(word) if self.direct else None
        if not plain:
            out = self._encoded(word)
        elif plain[2] or not word.islower():
            out = self[plain[1].lower()] + (self[plain[2]] if plain[2] else b"")
        else:
            out = self._letters_only(word)
        self[word] = out
        return out


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    from tokenizers import Tokenizer

    return WordIds(Tokenizer.from_str(tokenizer_json))


def tokenised_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    sequence_tokens: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece: the `keep` columns, piece, start, length and ids_crc32, and on request the token ids themselves."""
    with open(tokenizer_file) as f:
        tokenizer = documents.sparkSession.sparkContext.broadcast(f.read())
    end, width = SEPARATOR.to_bytes(4, "little"), 4 * sequence_tokens

    def start():
        ids_of = _word_ids(tokenizer.value).__getitem__

        def cut(texts):
            parts, upto = [], [0]
            for text in strings(texts):
                ids = b"".join(map(ids_of, text.replace("\n", " ").split(" "))) + end
                parts += [ids[i : i + width] for i in range(0, len(ids), width)]
                upto.append(len(parts))
            lengths = np.array([len(p) // 4 for p in parts], np.int64)
            fields = {"length": pa.array(lengths), "ids_crc32": pa.array(map(zlib.crc32, parts), pa.int64())}
            if with_ids:
                ids = np.frombuffer(b"".join(parts), "<i4")
                fields["ids"] = pa.ListArray.from_arrays(np.append(0, lengths.cumsum()).astype(np.int32), ids)
            pieces = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
            return [pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pieces)]

        return cut

    name = free_name(documents, "cut")
    fields = f"pieces array<struct<length:bigint,ids_crc32:bigint{',ids:array<int>' if with_ids else ''}>>"
    rows = with_results(documents, [text_col], start, fields, name, list(keep), TEXTS_AT_ONCE)
    pieces = rows.select(*[rows[c] for c in keep], F.posexplode(rows[name].pieces).alias("piece", "_part"))
    return pieces.select(*keep, "piece", (F.col("piece").cast("bigint") * sequence_tokens).alias("start"), "_part.*")


def packing_plan(counts: dict[int, int], sequence_tokens: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first rank, number, first sequence, offset) that place all pieces.

    `counts` has the number of pieces by length.  Piece first + i of a run goes
    to sequence first + i at the offset.  Free space is a list of runs of
    sequences with equal gaps, by gap.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    gaps: list[tuple[int, int, int]] = []  # gap, first sequence, number of sequences
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length,))
            if at == len(gaps):
                new = -(-left // (sequence_tokens // length))
                gaps.append((sequence_tokens, sequences, new))
                sequences += new
            gap, first, number = gaps.pop(at)
            # The smallest gap stays the smallest while it is filled: it takes all it can hold.
            layers = min(gap // length, left)
            filled = min(left // layers, number)
            for layer in range(layers):
                plan.append((length, rank, filled, first, sequence_tokens - gap + layer * length))
                rank += filled
            left -= layers * filled
            if gap > layers * length:
                insort(gaps, (gap - layers * length, first, filled))
            if filled < number:
                insort(gaps, (gap, first + filled, number - filled))
    return plan


def best_fit(pieces: DataFrame, tie_cols: Sequence[str], sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """`pieces` (column length, 1 to `sequence_tokens`) with sequence_id and offset.

    `tie_cols` tell pieces of equal length apart; pieces that agree in all of
    them may swap places.  Sequences are filled from offset 0 without gaps.
    """
    pieces = checkpointed(pieces.withColumn("_part", F.pmod(F.xxhash64(*tie_cols), F.lit(RANK_PARTS))), "pieces")
    parts = pieces.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = checkpointed(parts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))), "piece_counts")
    # At most one row per possible length reaches the driver.
    counts = {r[0]: r[1] for r in parts.groupBy("length").agg(F.sum("_n")).collect()}
    plan = packing_plan(counts, sequence_tokens)
    runs: dict[int, list] = {}
    for length, rank, number, sequence, offset in plan:
        runs.setdefault(length, []).append((rank, rank + number, sequence - rank, offset))
    table = pa.table({"length": pa.array(runs, pa.int64()), "_runs": pa.array(
        [[dict(zip(("lo", "hi", "shift", "offset"), run)) for run in x] for x in runs.values()],
        pa.list_(pa.struct([(c, pa.int64()) for c in ("lo", "hi", "shift", "offset")])),
    )})
    spark = pieces.sparkSession
    inside = Window.partitionBy("length", "_part").orderBy(*tie_cols)
    ranked = pieces.withColumn("_row", F.row_number().over(inside)).join(parts, ["length", "_part"])
    ranked = ranked.withColumn("_rank", F.col("_before") + F.col("_row") - 1)
    placed = ranked.join(F.broadcast(spark.createDataFrame(table)), "length").withColumn(
        "_run", F.filter("_runs", lambda r: (r["lo"] <= F.col("_rank")) & (F.col("_rank") < r["hi"]))[0]
    )
    columns = [c for c in pieces.columns if c != "_part"]
    return placed.select(*columns, (F.col("_rank") + F.col("_run.shift")).alias("sequence_id"), F.col("_run.offset").alias("offset"))
