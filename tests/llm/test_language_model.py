import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from rows import documents, prose

from cohortforge.llm import language_model as lm
from cohortforge.llm.language_model import score_texts, train_language_model
from cohortforge.llm.word_codes import token_codes

_LOWER = {b: b + 32 for b in range(65, 91)}


def tokens_of(text) -> list[str]:
    """Words split at ASCII white space, then an end."""
    for space in "\t\n\x0b\x0c\r":
        text = (text or "").replace(space, " ")
    return [w.translate(_LOWER) for w in text.split(" ") if w] + ["\n"]


def _text(seed: int, words: int = 150) -> str:
    """Words of one language, of a few hundred that the texts of the language share."""
    return " ".join(random.Random(seed).choices(prose(seed % 2, 300, ("en", "de")[seed % 2]).split(), k=words))


def test_equal_codes_mean_equal_words():
    r = random.Random(4)
    texts = [None, "", " ", "Ab", "aB c", "ÄB äb", "x" * 3000, *["".join(r.choices("aAbé \t\x0b\xa0", k=r.randint(0, 60))) for _ in range(3000)]]
    codes, ends = token_codes(pa.array(["cut off", *texts]).slice(1))
    words = [tokens_of(t) for t in texts]
    assert ends.tolist() == np.cumsum([len(w) for w in words]).tolist()
    pairs = set(zip([w for ws in words for w in ws], codes.tolist()))
    assert len(pairs) == len({w for w, _ in pairs}) == len({c for _, c in pairs})
    assert token_codes(pa.array([], pa.string()))[0].tolist() == []


def _plain_score(codes: list[int], counts: dict, model) -> float:
    """Log10 probability of one text, token by token."""
    mask, total = (1 << 64) - 1, 0.0
    rows, odds = lm.feature_rows(), lm.tree_odds(model.leaves)
    for k, code in enumerate(codes):
        before, second = (codes[k - 1] if k else 0), (codes[k - 2] if k > 1 else 0)
        own = code % lm.CLASSES
        sums = [sum(model.weights[f, c] for f in rows[second % lm.CLASSES * lm.CLASSES + before % lm.CLASSES]) for c in range(lm.CLASSES)]
        total += sums[own] - math.log(sum(map(math.exp, sums)))
        one = lambda x: int(lm.mixed(np.array([x & mask], np.uint64))[0])
        features = [one(before + 1), one(second + 2), one(one(second) + before)]
        leaf = code >> (64 - lm.LEVELS)
        for level in range(lm.LEVELS):
            node = (1 << level) + (leaf >> (lm.LEVELS - level))
            places = [(f + ((own << lm.LEVELS) + node) * 0x9E3779B97F4A7C15 & mask) >> (64 - lm.TABLE_BITS) for f in features]
            z = odds[own, node] + sum(model.word_weights[p] for p in places)
            total -= math.log(1 + math.exp(-z if leaf >> (lm.LEVELS - 1 - level) & 1 else z))
        total += math.log((counts.get(code, 0) + 1) / model.leaves[own, leaf])
    return total / math.log(10)


def test_counts_and_probabilities(spark):
    train = [None, "", *map(_text, range(80))]
    asked = [None, "", "The the THE unseen", _text(3), _text(3), _text(500, 5000), *map(_text, range(600, 640))]
    model = train_language_model(documents(spark, train))
    counts = Counter(w for t in train for w in tokens_of(t))
    by_code = Counter(c for t in train for c in token_codes(pa.array([t], pa.string()))[0].tolist())
    assert (model.tokens, model.distinct) == (sum(counts.values()), len(counts))
    better, docs = 0, documents(spark, asked)
    for slot_bits in (4, lm.SLOT_BITS):  # few slots leave most words to the join
        for r in score_texts(docs, model, keep=["doc_id"], slot_bits=slot_bits).collect():
            tokens = tokens_of(asked[r.doc_id])
            base = sum(math.log10((counts[w] + 1) / (model.tokens + model.distinct + 1)) for w in tokens)
            assert (r.n_tokens, r.n_known) == (len(tokens), sum(w in counts for w in tokens))
            assert abs(r.base_score - base) < 1e-6
            if len(tokens) < 200:
                plain = _plain_score(token_codes(pa.array([asked[r.doc_id]], pa.string()))[0].tolist(), by_code, model)
                assert abs(r.score - plain) < 1e-3 * len(tokens)
            better += r.score > r.base_score
    assert better > 70
    assert score_texts(docs.limit(0), model).count() == 0
    untaught = train_language_model(docs.limit(0), rounds=1)
    assert untaught.tokens == 0 and score_texts(docs, untaught).count() == len(asked)


def test_class_probabilities_sum_to_one(spark):
    model = train_language_model(documents(spark, ["a b c a b c", "b c a"]))
    likely = np.exp(lm.class_log_probabilities(model.weights, np.arange(lm.CLASSES**2)))
    assert np.allclose(likely.sum(axis=1), 1)


def test_words_of_one_class_depend_on_the_words_before(spark):
    # Made-up phrases; all second and fourth words end alike, so they share a class.
    r = random.Random(3)
    phrases = ["red baking blue walking", "old walking new baking"]
    train = [" ".join(r.choices(phrases, k=40)) for _ in range(60)]
    asked = ["red baking blue walking " * 5, "red walking blue baking " * 5]
    model = train_language_model(documents(spark, train))
    right, swapped = (r.score for r in score_texts(documents(spark, asked), model).orderBy("doc_id").collect())
    assert right > swapped + 3


def test_leaf_probabilities_of_a_class_sum_to_one():
    r = np.random.default_rng(1)
    odds = lm.tree_odds(r.random((lm.CLASSES, 1 << lm.LEVELS)) + 0.1)
    weights = r.normal(size=1 << lm.TABLE_BITS).astype(np.float32)
    codes = np.array([(77, 991, (leaf << (64 - lm.LEVELS)) + 5) for leaf in range(1 << lm.LEVELS)], np.uint64)
    logs = lm.word_log_probabilities(codes.ravel(), np.arange(1, len(codes) + 1) * 3, odds, weights)
    assert abs(np.exp(logs[2::3].astype(float)).sum() - 1) < 1e-4
