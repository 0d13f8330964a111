"""Small made-up tables with odd rows for the corpus operators."""

import random

SYLLABLES = {
    "en": "th he in er an re on at en nd ti es or te of ed is it al ar".split(),
    "de": "sch ei ich ung der ein ach ver keit lich tz mm rück öf üb äh ßt pf zw auf".split(),
}


def prose(seed: int, words: int, lang: str = "en") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 4))) for _ in range(words))


def documents(spark, texts, first_id: int = 0):
    """Rows of doc_id and text, dealt over several partitions, with extra columns whose names clash with results."""
    rows = [(first_id + i, t, "x", 7, "y") for i, t in enumerate(texts)]
    schema = "doc_id bigint, text string, result string, n_words int, fingerprint string"
    return spark.createDataFrame(rows, schema).repartition(3)
