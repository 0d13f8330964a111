"""Score texts with a hashed maximum-entropy language model.

Each word belongs to a class, found from its spelling alone.  A word's
probability is that of its class after the two classes before it, times its own
within the class after the two words before it.  Both use hashed features: the
class or word before, the two before together, and, skipping one, that before.

The class model is a softmax.  Within a class the softmax is a binary tree: the
bits of a word's hash lead from the class to a leaf, and at each node the
features shift the log-odds that word counts alone would give.  Words that meet
in a leaf share it by counts.

Texts become arrays of 64-bit word codes (`word_codes`), and all work is done on
such arrays.  Spark sums the counts of words and class triples.  The class model
is trained by gradient updates over the triples, the word model by updates over
all training texts.  A task's gradient is as large as the feature table, whose
size is fixed, and the sums of all tasks are added up by ranges of the table.
For scoring, tasks look up the counts of frequent words in a table of fixed
size; those of all others are joined by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.texts import free_name, with_results
from cohortforge.llm.word_codes import CLASSES, mixed, token_codes
from cohortforge.runtime import checkpointed

#: Hashed features of the class model; each has a weight for every class.
FEATURES = 1 << 13
ROUNDS = 6
#: Bits of a place in the table of frequent words.
SLOT_BITS = 20
#: Texts whose tokens are held at once, and tokens whose features are.
BATCH_TEXTS = 500
BATCH_TOKENS = 1 << 17
#: Made-up observations of each feature of the class model that speak for a weight of zero.
PRIOR = 1.0
#: Gradient updates of the word model; each reads all training texts.
WORD_ROUNDS = 2
#: Pull of a word feature's weight towards zero: the inverse variance of its Gaussian prior.
WORD_PRIOR = 16.0
#: Levels of a class's tree, and bits of a place in the table of word features.
LEVELS = 8
TABLE_BITS = 20
#: Weights whose gradients travel as one row, and the fraction to which gradients are kept.
PART = 1 << 12
UNIT = 2.0**-10
CONTEXTS = CLASSES * CLASSES


def _before(values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token the value before it and the one before that; texts begin after two zeros."""
    before, second = np.zeros_like(values), np.zeros_like(values)
    before[1:], second[2:] = values[:-1], values[:-2]
    starts = np.concatenate([[0], ends[:-1]])
    before[starts] = second[starts] = 0
    second[starts[starts + 1 < len(values)] + 1] = 0
    return before, second


def classes_of(codes: np.ndarray) -> np.ndarray:
    return (codes & np.uint64(CLASSES - 1)).astype(np.int64)


def leaves_of(codes: np.ndarray) -> np.ndarray:
    """Place of each word's leaf among all classes' leaves."""
    return (classes_of(codes) << LEVELS) + (codes >> np.uint64(64 - LEVELS)).astype(np.int64)


def _contexts(classes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each token the two classes before it as one number."""
    before, second = _before(classes, ends)
    return second * CLASSES + before


def tree_odds(leaves: np.ndarray) -> np.ndarray:
    """Log-odds of each node's upper half by counts alone.

    `leaves` has each class's counts by leaf.  A class's node of level k whose
    words' hashes begin with the k bits x is at 2**k + x.
    """
    odds, sums = np.zeros(leaves.shape, np.float32), leaves
    while sums.shape[1] > 1:
        half = sums.shape[1] // 2
        odds[:, half : 2 * half] = np.log(sums[:, 1::2] / sums[:, ::2])
        sums = sums[:, ::2] + sums[:, 1::2]
    return odds


def word_features(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of what comes before each token: the word before, the one before that, and both."""
    before, second = _before(codes, ends)
    return np.stack([mixed(before + np.uint64(1)), mixed(second + np.uint64(2)), mixed(mixed(second) + before)])


def branches(codes: np.ndarray, features: np.ndarray, odds: np.ndarray, weights: np.ndarray):
    """For each level of the trees: whether tokens take the upper half, its log-odds, and the places of the weights used."""
    leaves, flat = leaves_of(codes), odds.reshape(-1)
    first, bits = leaves >> LEVELS << LEVELS, leaves & ((1 << LEVELS) - 1)
    for level in range(LEVELS):
        node = first + (1 << level) + (bits >> (LEVELS - level))
        places = ((features + node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).view(np.int64)
        yield (bits >> (LEVELS - 1 - level)) & 1, flat[node] + weights[places].sum(axis=0), places


def word_log_probabilities(codes: np.ndarray, ends: np.ndarray, odds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Natural-log probability of each token's leaf within its class."""
    features, out = word_features(codes, ends), np.empty(len(codes), np.float32)
    for at in range(0, len(codes), BATCH_TOKENS):
        part = slice(at, at + BATCH_TOKENS)
        inverse = np.ones(len(out[part]))
        for upper, z, _ in branches(codes[part], features[:, part], odds, weights):
            inverse *= 1 + np.exp(np.clip(np.where(upper, -z, z), -30, 30))
        out[part] = -np.log(inverse)
    return out


def feature_rows() -> np.ndarray:
    """The hashed features of each context."""
    second, before = np.divmod(np.arange(CONTEXTS), CLASSES)
    kinds = np.stack([before, CLASSES + second, 2 * CLASSES + second * CLASSES + before], axis=1).astype(np.uint64)
    return ((kinds * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURES.bit_length() + 1)).astype(np.int64)


def class_log_probabilities(weights: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Natural-log class probabilities after each context."""
    sums = weights[feature_rows()[contexts]].sum(axis=1)
    sums -= sums.max(axis=1, keepdims=True)
    return sums - np.log(np.exp(sums).sum(axis=1, keepdims=True))


@dataclass
class LanguageModel:
    """Trained weights, word counts (a Spark table of code and n) and their totals."""

    weights: np.ndarray
    words: DataFrame
    tokens: int
    distinct: int
    leaves: np.ndarray
    word_weights: np.ndarray


def _token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_TEXTS):
            yield token_codes(batch.column(0).slice(at, BATCH_TEXTS))


def _count(texts: DataFrame) -> DataFrame:
    """code, triple, n: counts of words (triple is null) and of three classes in a row (code is null)."""

    def run(batches):
        triples = np.zeros(CLASSES**3, np.int64)
        for codes, ends in _token_batches(batches):
            own = classes_of(codes)
            triples += np.bincount(_contexts(own, ends) * CLASSES + own, minlength=len(triples))
            words, n = np.unique(codes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.nulls(len(n), pa.int32()), pa.array(n)], ["code", "triple", "n"])
        cells = np.flatnonzero(triples)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(cells), pa.int64()), pa.array(cells.astype(np.int32)), pa.array(triples[cells])], ["code", "triple", "n"]
        )

    counts = texts.mapInArrow(run, "code bigint, triple int, n bigint")
    return checkpointed(counts.groupBy("code", "triple").agg(F.sum("n").alias("n")), "token_counts")


def _leaf_counts(words: DataFrame) -> np.ndarray:
    """Tokens and distinct words of each leaf, and one unseen word spread over each class's leaves."""
    leaf = F.col("code").bitwiseAND(CLASSES - 1) * (1 << LEVELS) + F.shiftrightunsigned("code", 64 - LEVELS)
    leaves = np.full(CLASSES << LEVELS, 0.5**LEVELS)
    # At most CLASSES << LEVELS rows reach the driver.
    found = words.groupBy(leaf.cast("int").alias("leaf")).agg((F.sum("n") + F.count("*")).alias("n")).toArrow()
    leaves[found["leaf"].to_numpy()] += found["n"].to_numpy()
    return leaves.reshape(CLASSES, -1)


def _train_words(texts: DataFrame, odds: np.ndarray, rounds: int) -> np.ndarray:
    """Weights of the word features, from gradient updates over all texts."""
    weights = np.zeros(1 << TABLE_BITS, np.float32)
    for _ in range(rounds):
        sent = texts.sparkSession.sparkContext.broadcast((odds, weights))

        def gradient(batches, sent=sent):
            odds, weights = sent.value
            sums = np.zeros(len(weights), np.complex64)  # gradient and curvature
            for codes, ends in _token_batches(batches):
                features = word_features(codes, ends)
                for at in range(0, len(codes), BATCH_TOKENS):
                    part = slice(at, at + BATCH_TOKENS)
                    for upper, z, places in branches(codes[part], features[:, part], odds, weights):
                        likely = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
                        both = np.empty(len(z), np.complex64)
                        both.real, both.imag = upper - likely, likely * (1 - likely)
                        for column in places:
                            np.add.at(sums, column, both)
            for at in range(0, len(sums), PART):
                if sums[at : at + PART].any():
                    yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([sums[at : at + PART].tobytes()])], ["at", "sums"])

        def add_up(batches):
            # Whole numbers of a small unit, so the order of the tasks makes no difference.
            totals: dict[int, np.ndarray] = {}
            for batch in batches:
                for at, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    part = np.rint(np.frombuffer(sums, np.float32).astype(np.float64) / UNIT).astype(np.int64)
                    totals[at] = totals[at] + part if at in totals else part
            if totals:
                yield pa.RecordBatch.from_arrays([pa.array(list(totals)), pa.array([t.tobytes() for t in totals.values()])], ["at", "sums"])

        parts = texts.mapInArrow(gradient, "at bigint, sums binary").repartition("at").mapInArrow(add_up, "at bigint, sums binary")
        old, weights = weights, weights.copy()
        # As many numbers as the table has, whatever the corpus.
        for at, sums in parts.toLocalIterator():
            slope, curve = np.frombuffer(sums, np.int64).reshape(-1, 2).T * UNIT
            # Three features share each step, so it can't overshoot.
            weights[at : at + PART] += (slope - WORD_PRIOR * old[at : at + PART]) / (3 * curve + WORD_PRIOR)
        sent.unpersist()
    return weights


def _train_classes(triples: DataFrame, rounds: int) -> np.ndarray:
    """Weights of the class model, from gradient updates over counts of three classes in a row."""
    weights = np.zeros((FEATURES, CLASSES))
    triples = checkpointed(triples.repartition(4, F.floor(F.col("triple") / CLASSES)), "class_triples")
    for _ in range(rounds):
        sent = triples.sparkSession.sparkContext.broadcast(weights)

        def gradient(batches, sent=sent):
            seen = np.zeros((CONTEXTS, CLASSES))
            for batch in batches:
                seen.reshape(-1)[batch.column(0).to_numpy()] += batch.column(1).to_numpy()
            used = np.flatnonzero(seen.any(axis=1))
            likely = np.exp(class_log_probabilities(sent.value, used))
            both = np.zeros((2, FEATURES, CLASSES))
            for k, mass in enumerate((seen[used], likely * seen[used].sum(axis=1, keepdims=True))):
                for column in feature_rows()[used].T:
                    np.add.at(both[k], column, mass)
            yield pa.RecordBatch.from_arrays([pa.array([both[k].astype(np.float32).tobytes() for k in (0, 1)]), pa.array([0, 1])], ["sums", "kind"])

        # Two arrays of fixed size from each of four tasks, whatever the corpus.
        total = np.zeros((2, FEATURES * CLASSES))
        for sums, kind in triples.mapInArrow(gradient, "sums binary, kind bigint").toLocalIterator():
            total[kind] += np.frombuffer(sums, np.float32)
        observed, expected = total.reshape(2, FEATURES, CLASSES)
        # The gradient is observed - expected; taken on a log scale and shared by the three features, a step can't overshoot.
        weights = weights + np.log((observed + PRIOR) / (expected + PRIOR * np.exp(weights))) / 3
        sent.unpersist()
    return weights


def train_language_model(documents: DataFrame, text_col: str = "text", rounds: int = ROUNDS) -> LanguageModel:
    """Learn from all documents; a null text is an empty one, which still has its end.

    Words are told apart by 58 bits of hash and their class.
    """
    texts = documents.select(text_col)
    counts = _count(texts)
    words = counts.where("code is not null").select("code", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    leaves = _leaf_counts(words)
    word_weights = _train_words(texts, tree_odds(leaves), WORD_ROUNDS)
    weights = _train_classes(counts.where("code is null").select("triple", "n"), rounds)
    return LanguageModel(weights, words, tokens, distinct, leaves, word_weights)


def frequent_words(words: DataFrame, slot_bits: int = SLOT_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of frequent words; each slot, named by a code's first bits, holds its most frequent word.

    Codes of equal count go to the smaller one.  A free slot holds 0, which no word has for a code.
    """
    slot = F.shiftrightunsigned("code", 64 - slot_bits)
    best = words.groupBy(slot.alias("slot")).agg(F.max(F.struct("n", (-F.col("code")).alias("code"))).alias("best"))
    # As many rows as there are slots, at most.
    found = best.select("slot", "best.n", (-F.col("best.code")).alias("code")).toArrow()
    codes, counts = np.zeros(1 << slot_bits, np.int64), np.zeros(1 << slot_bits, np.int64)
    codes[found["slot"].to_numpy()], counts[found["slot"].to_numpy()] = found["code"].to_numpy(), found["n"].to_numpy()
    return codes, counts


def score_texts(
    documents: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None, slot_bits: int = SLOT_BITS
) -> DataFrame:
    """The `keep` columns (all by default) with n_tokens, n_known, base_score and score.

    n_known counts tokens that occur in training.  base_score is the log10
    probability by word counts alone, each plus one; score is the model's.
    A null or empty text has one token, its end.
    """
    keep = list(documents.columns if keep is None else keep)
    sent = documents.sparkSession.sparkContext.broadcast((*frequent_words(model.words, slot_bits), model.weights, model.leaves, model.word_weights))

    def start():
        names, counts, weights, leaves, word_weights = sent.value
        table = class_log_probabilities(weights, np.arange(CONTEXTS)).astype(np.float32)
        odds, sizes = tree_odds(leaves), np.log(leaves).astype(np.float32).reshape(-1)

        def run(texts):
            codes, ends = token_codes(texts)
            if not len(codes):
                return [[], [], [], [], []]
            own, starts = classes_of(codes), np.concatenate([[0], ends[:-1]])
            slots = (codes >> np.uint64(64 - slot_bits)).astype(np.int64)
            known = names[slots] == codes.view(np.int64)
            logs = np.log10(np.where(known, counts[slots], 0) + 1.0)
            rare = np.flatnonzero(~known)
            words = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, np.append(starts, len(codes))), pa.int32()), pa.array(codes[rare].view(np.int64)))
            likely = table[_contexts(own, ends), own] + word_log_probabilities(codes, ends, odds, word_weights) - sizes[leaves_of(codes)]
            in_context = np.add.reduceat(likely.astype(np.float64), starts) / np.log(10)
            return [pa.array(ends - starts), pa.array(np.add.reduceat(known.astype(np.int64), starts)), pa.array(np.add.reduceat(logs, starts)), pa.array(in_context), words]

        return run

    name, row = free_name(documents, "lm"), free_name(documents, "row")
    fields = "n_tokens bigint, n_known bigint, counted double, context double, rare array<bigint>"
    made = with_results(documents, [text_col], start, fields, name, keep, BATCH_TEXTS).withColumn(row, F.monotonically_increasing_id())
    made = checkpointed(made, "scored_tokens")
    rare = made.select(F.col(row).alias("at"), F.explode(f"{name}.rare").alias("code")).join(model.words, "code")
    rare = rare.groupBy("at").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1.0)).alias("logs"))
    both = made.join(rare, made[row] == rare["at"], "left")
    counted = made[name].counted + F.coalesce(rare["logs"], F.lit(0.0))
    return both.select(
        *[made[c] for c in keep],
        made[name].n_tokens.alias("n_tokens"),
        (made[name].n_known + F.coalesce(rare["found"], F.lit(0))).alias("n_known"),
        (counted - made[name].n_tokens * F.log10(F.lit(model.tokens + model.distinct + 1.0))).alias("base_score"),
        (counted + made[name].context).alias("score"),
    )
