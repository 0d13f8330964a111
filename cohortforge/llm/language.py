"""Tell a text's language by compression.

Each language has a zstandard raw-content dictionary: whole sample texts, one
after another.  A text is lower-cased and cut into pieces, each piece is compressed with each
dictionary, and the language with the smallest total is chosen.  Where the
runner-up is nearly as small the answer is flagged as rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.llm.texts import strings, with_results

UNKNOWN = "und"
#: Most bytes of all dictionaries together, and most sample texts per language.
DICTIONARY_BYTES, SAMPLE_TEXTS = 256_000, 400
#: Bytes that are compressed at once, so that a long text keeps leaning on the dictionaries.
PIECE_BYTES = 4096
LEVEL = 9
#: Least share by which the best total must undercut the runner-up.
MIN_MARGIN = 0.005


def train_dictionaries(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_texts: int = SAMPLE_TEXTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """Sample text per language, from at most `sample_texts` labelled texts each.

    The texts are those with the least hashes, so the choice doesn't depend on
    row order, and copies of a text count once.  `dictionary_bytes` is shared out evenly, which bounds what is
    sent to the tasks.  Rows without text or language are left out.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash")).where(
        F.col("lang").isNotNull() & (F.length(F.trim("text")) > 0)
    )
    first = Window.partitionBy("lang").orderBy("hash")
    hashes = rows.select("lang", "hash").distinct()
    places = hashes.withColumn("place", F.row_number().over(first)).where(F.col("place") <= sample_texts)
    languages = places.select("lang").distinct().count()
    # Only hashes are ranked, so the texts themselves are moved for the chosen few.
    chosen = rows.join(F.broadcast(places), ["lang", "hash"]).groupBy("lang", "place").agg(F.min("text").alias("text"))
    share = dictionary_bytes // max(1, languages)
    samples: dict[str, bytes] = {}
    for lang, _, text in chosen.orderBy("lang", "place").toLocalIterator():
        have = samples.get(lang, b"")
        if len(have) < share:
            samples[lang] = (have + b"\n" + text.lower().encode())[:share]
    return samples


def detect_language(
    documents: DataFrame,
    dictionaries: dict[str, bytes],
    name: str = "language",
    text_col: str = "text",
    keep: list[str] | None = None,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Documents with a struct `name`: lang, score and rejected.

    lang is the language with the smallest total, the first in alphabetical
    order on a tie, and `und` for a text that is null or has no letter, or if
    no language was learned.  score is the share by which that total undercuts
    the runner-up's (1 if there is no other language, 0 for `und`).  rejected
    is true for `und` and where the score is below `min_margin`, whatever the
    text's length.
    """
    known = documents.sparkSession.sparkContext.broadcast(sorted(dictionaries.items()))

    def start():
        import zstandard

        names, coders = [], []
        for lang, sample in known.value:
            data = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            names.append(lang)
            coders.append(
                zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False
                ).compress
            )

        def sizes(text: str) -> list[int]:
            raw = text.lower().encode()
            pieces = [raw[i : i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]
            return [sum(len(code(p)) for p in pieces) for code in coders]

        def detect(texts):
            langs, scores, rejected = [], [], []
            for text in strings(texts):
                if not coders or not any(map(str.isalpha, text)):
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    rejected.append(True)
                    continue
                totals = sizes(text)
                best = min(totals)
                langs.append(names[totals.index(best)])
                scores.append(1 - best / sorted(totals)[1] if len(totals) > 1 else 1.0)
                rejected.append(scores[-1] < min_margin)
            return [langs, scores, rejected]

        return detect

    return with_results(documents, [text_col], start, "lang string, score double, rejected boolean", name, keep)
