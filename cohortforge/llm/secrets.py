"""Find credentials in texts: fixed patterns, and random-looking strings.

The patterns are assignments to names such as `password`, access key ids and
long hexadecimal strings.  What they miss is found by comparing two character
Markov models, one of random strings and one of ordinary identifiers: a run of
identifier characters is reported where the mean of its transitions'
log-likelihood ratios passes a threshold.  Both models are counts of character
pairs in labelled samples.  Spark sums those of a corpus; samples made by rule
add what a corpus may lack, such as names in program code, dates and rules.
"""

from __future__ import annotations

import base64
import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.texts import strings, with_results

ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"
KINDS = (ASSIGN, ACCESS, HEX, RANDOM)
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
MIN_ASSIGNED, MIN_ACCESS, MIN_RANDOM = 6, 20, 16
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_RANDOM},}}")
#: Mean natural-log evidence for "random", per pair of characters, at which a string is reported.
MIN_EVIDENCE = 0.25
#: Weight, in pairs, of a character's overall share beside its share after the character before.
BACKOFF = 20.0
#: Share of each model that takes all characters for equally likely, so that no single pair proves much.
EVEN_SHARE = 0.05

# Words that names in program code are made of.
_NAME_WORDS = """
access account action active address admin agent album alert always amount answer apache array audio author backend backup balance
batch between binary block board branch browser buffer build button cache calendar callback camera cancel channel chapter charset
check class client cluster column command comment common company component config connection console constant container content
context control country create current custom data database date debug decode default delete delivery design detail device digital
directory disk display document domain download driver duration dynamic edit element email enable encode end engine entry
environment error event example exception execute export factory failure feature file filter first folder format frame function
gateway general generate global google graph group handler hash header health height history home host image implementation import
index info initial input install instance integer interface internal invalid item java join journal json kernel keyboard language
large last layer layout length level library license limit line link list listener local location logger login
""".split()

#: Texts held as Python strings or character codes at once; codes take eight times a text's size.
ROWS_AT_ONCE = 256

_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_SIZE = len(_SYMBOLS) + 1
_CODES = np.zeros(256, np.int64)
_CODES[np.frombuffer(_SYMBOLS.encode(), np.uint8)] = np.arange(1, _SIZE)
_SPANS = "array<struct<kind:string,start:int,end:int>>"


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns' matches, by start, then kind."""
    found = []
    if ":" in text or "=" in text:
        found += [(*m.span(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in _ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [(*m.span(), 2) for m in _HEX.finditer(text)]
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda s: (s[0], s[2]))]


def _outside(start: int, end: int, spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """The parts of a run of characters that no span covers, if long enough to be judged."""
    parts = []
    for a, b, _ in spans:
        if a < end and start < b:
            parts.append((start, a))
            start = b
    return [(a, b) for a, b in [*parts, (start, end)] if b - a >= MIN_RANDOM]


def pair_counts(samples: list[str]) -> np.ndarray:
    """How often each pair of neighbouring characters occurs inside the samples."""
    codes = _CODES[np.frombuffer("\n".join(samples).encode(), np.uint8)]
    both = (codes[:-1] > 0) & (codes[1:] > 0)
    return np.bincount((codes[:-1] * _SIZE + codes[1:])[both], minlength=_SIZE * _SIZE)


def ordinary_identifiers() -> list[str]:
    """Names in the usual styles of program code, paths, dates, numbers and rules."""
    out = []
    for k in range(4 * len(_NAME_WORDS)):
        some = [_NAME_WORDS[(7 * k + i * (k % 11 + 1)) % len(_NAME_WORDS)] for i in range(2 + k % 4)]
        title = "".join(w.title() for w in some)
        out += ["_".join(some).upper(), *[sign.join(some) for sign in "_-/"], title, some[0] + title[len(some[0]) :], f"{some[0]}/{some[1]}/{title}"]
    out += [f"{year}-{month:02}-{day:02}{after}" for year in range(2010, 2030) for month in range(1, 13) for day in (1, 15, 28) for after in ("", "/", "_", "T")]
    return out + [str(7919 * k**4) for k in range(100, 600)] + [c * 1000 for c in "-=_+/0x"]


def random_strings() -> list[str]:
    return [base64.b64encode(hashlib.sha256(b"%d" % k).digest()).decode().rstrip("=") for k in range(1000)]


def labelled_samples(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Samples from a corpus, one row per document: `random` has the values
    that the fixed patterns find, `ordinary` the text without them."""

    def start():
        def split(texts):
            random, ordinary = [], []
            for text in strings(texts):
                at, values, rest = 0, [], []
                for a, b, kind in pattern_spans(text):
                    value = text[max(a, at) : b]
                    values.append(re.split(r"[:=]", value, maxsplit=1)[-1].strip(" \"'") if kind == ASSIGN else value)
                    rest.append(text[at:a])
                    at = max(at, b)
                random.append(values)
                ordinary.append([*rest, text[at:]])
            return [random, ordinary]

        return split

    made = with_results(documents, [text_col], start, "random array<string>, ordinary array<string>", "sample", [], ROWS_AT_ONCE)
    return made.select("sample.*")


def train_randomness(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio (random over ordinary) of each character pair.

    `samples` has the string arrays `random` and `ordinary`.  The samples made by
    rule are added; all ordinary text together weighs as much as those do, so
    that a large corpus doesn't hide them.  Rare pairs lean on the second
    character's overall share.  Without any labelled sample all pairs are alike
    and nothing is reported.
    """

    def count(batches):
        total = np.zeros((2, _SIZE * _SIZE), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                for k in (0, 1):
                    total[k] += pair_counts([x or "" for x in part.column(k).flatten().to_pylist()])
        label, pair = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(pair), pa.array(total[label, pair])], ["l", "p", "n"])

    counts = np.zeros((2, _SIZE * _SIZE))
    # At most one row per label and pair of characters reaches the driver.
    summed = samples.select("random", "ordinary").mapInArrow(count, "l bigint, p bigint, n bigint")
    for label, pair, n in summed.groupBy("l", "p").agg(F.sum("n")).collect():
        counts[label, pair] = n
    if not counts.any():
        return np.zeros((_SIZE, _SIZE))
    named = pair_counts(ordinary_identifiers())
    counts[0] += pair_counts(random_strings())
    counts[1] = counts[1] / max(1, counts[1].sum()) * named.sum() + named
    tables = counts.reshape(2, _SIZE, _SIZE)
    alone = (tables.sum(axis=1, keepdims=True) + 1) / (tables.sum(axis=(1, 2), keepdims=True) + _SIZE)
    likely = (tables + BACKOFF * alone) / (tables.sum(axis=2, keepdims=True) + BACKOFF)
    random, ordinary = np.log((1 - EVEN_SHARE) * likely + EVEN_SHARE / len(_SYMBOLS))
    return random - ordinary


def find_secrets(
    documents: DataFrame,
    evidence: np.ndarray,
    name: str = "secrets",
    text_col: str = "text",
    keep: list[str] | None = None,
    min_evidence: float = MIN_EVIDENCE,
    redacted: str | None = None,
) -> DataFrame:
    """Documents with a struct `name`: spans (kind, start, end in code points,
    end exclusive; by start, then kind) and clean_text.

    The kinds are `assign`, `access` and `hex` for the patterns and `random`
    for strings of 16 or more characters, outside the patterns' matches, that
    the models of `train_randomness` take for random.  clean_text is the text
    with each secret replaced by `redacted`, or null if that isn't given.
    Null and empty texts have no spans, and a null text stays null.
    """

    def start():
        def scan(texts):
            texts_in = texts.to_pylist()
            spans, asked, owners = [], [], []
            for i, text in enumerate(texts_in):
                own = pattern_spans(text or "")
                spans.append(own)
                for m in _CANDIDATE.finditer(text or ""):
                    for a, b in _outside(*m.span(), own):
                        asked.append(text[a:b])
                        owners.append((i, a, b))
            if asked:
                codes = _CODES[np.frombuffer("".join(asked).encode(), np.uint8)]
                ends = np.cumsum([len(x) for x in asked])
                steps = np.concatenate([[0.0], evidence[codes[:-1], codes[1:]]])
                starts = np.concatenate([[0], ends[:-1]])
                steps[starts] = 0.0
                for k in np.nonzero(np.add.reduceat(steps, starts) >= min_evidence * (ends - starts - 1))[0]:
                    i, a, b = owners[k]
                    spans[i].append((a, b, RANDOM))
            out, clean = [], []
            for text, own in zip(texts_in, spans):
                own.sort(key=lambda s: (s[0], KINDS.index(s[2])))
                out.append([{"kind": k, "start": a, "end": b} for a, b, k in own])
                clean.append(None if redacted is None else redact(text, own, redacted))
            return [out, clean]

        return scan

    return with_results(documents, [text_col], start, f"spans {_SPANS}, clean_text string", name, keep, ROWS_AT_ONCE)


def redact(text: str | None, spans: list[tuple[int, int, str]], mark: str) -> str | None:
    """The text with each span, or group of overlapping spans, replaced by `mark`."""
    if not spans:
        return text
    parts, at = [], 0
    for a, b, _ in spans:
        if a >= at:
            parts += [text[at:a], mark]
        at = max(at, b)
    return "".join([*parts, text[at:]])
