"""Named jobs on a folder with the tables `documents`, `benchmark`, `pages` and `embeddings`.

Each takes a Spark session and the folder and returns a DataFrame with one
row per document, piece, page or match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.llm import (
    clustering,
    decontamination,
    language,
    language_model,
    mixing,
    packing,
    passage_dedup,
    secrets,
    simhash,
    substring_dedup,
    url_filter,
    vector_search,
)

#: Host and path rules of the URL filter.
URL_RULES = (
    ("net/", url_filter.BLOCK),
    ("example.net/en/", url_filter.ALLOW),
    ("example.com/de/", url_filter.BLOCK),
    ("org/fr/", url_filter.ALLOW),
)
TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").select(*columns)


def id_remainder(id_col: str, parts: int) -> Column:
    """CRC-32 of the id's text, modulo `parts`: deals documents to folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def tokenizer_file(folder: str | None = None) -> str:
    """The word tokenizer's file, in `folder` or the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in 10-word passages of benchmark items."""
    found = decontamination.find_benchmark_passages(
        read_table(spark, folder, "documents", "doc_id", "text"),
        read_table(spark, folder, "benchmark", "item_id", "text"),
        keep=["doc_id"],
    )
    hits = F.aggregate("overlap.hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])
    return found.select(
        "doc_id",
        "overlap.n_words",
        hits.alias("n_hit"),
        F.size("overlap.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts and places, by pattern and by character models."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    evidence = secrets.train_randomness(secrets.labelled_samples(documents))
    found = secrets.find_secrets(documents, evidence, keep=["doc_id"])
    spans = F.col("secrets.spans")

    def number(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")

    def listed(chosen: Column) -> Column:
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        number(secrets.ASSIGN).alias("n_assign"),
        number(secrets.ACCESS).alias("n_access"),
        number(secrets.HEX).alias("n_hex"),
        F.sha2(listed(F.filter(spans, lambda s: s["kind"] != secrets.RANDOM)), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; one fold of four is held out from learning."""
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False))
    documents = read_table(spark, folder, "documents", "doc_id", "text", "lang").withColumn("held_out", held_out)
    dictionaries = language.train_dictionaries(documents.where(~F.col("held_out")))
    found = language.detect_language(documents, dictionaries, keep=["doc_id", "held_out"])
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.rejected")


def sequence_packing(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token pieces in sequences of at most 2048 tokens."""
    pieces = packing.tokenised_pieces(read_table(spark, folder, "documents", "doc_id", "text"), tokenizer_file(tokenizer_dir))
    return packing.best_fit(pieces, ["doc_id", "piece", "ids_crc32"])


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL; pages that a rule decides teach the model for the rest."""
    pages = url_filter.with_host_and_path(read_table(spark, folder, "pages", "page_id", "url"), "url", ["page_id"])
    rule = url_filter.matching_rule(F.col("host"), F.col("path"), URL_RULES)
    labelled = pages.select("host", "path", (rule["verdict"] == url_filter.BLOCK).cast("int").alias("blocked"))
    model = url_filter.train_url_model(labelled.where("blocked is not null"))
    return url_filter.judge_urls(pages, URL_RULES, model)


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id it is linked to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents", "doc_id", "text"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Five best inner products for every vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings", "vec_id", "embedding")
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 100-byte strings that the corpus has had before."""
    found = substring_dedup.remove_repeated_bytes(read_table(spark, folder, "documents", "doc_id", "text"))
    return found.drop("kept")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-word passages of documents with smaller ids."""
    found = passage_dedup.remove_repeated_passages(read_table(spark, folder, "documents", "doc_id", "text"))
    return found.drop("kept")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document; one fold of seven is held out from learning."""
    held_out = F.coalesce(id_remainder("doc_id", 7) == 2, F.lit(False))
    documents = read_table(spark, folder, "documents", "doc_id", "text").withColumn("held_out", held_out)
    model = language_model.train_language_model(documents.where(~F.col("held_out")))
    scored = language_model.score_texts(documents, model, keep=["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the 64-component vectors, with each vector's distance and each cluster's inertia."""
    vectors = read_table(spark, folder, "embeddings", "vec_id", "embedding")
    return clustering.with_inertia(clustering.cluster_vectors(vectors, keep=["vec_id"])).select("vec_id", "group.*")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a training mix takes from each document, and where in the run it reads them."""
    documents = read_table(spark, folder, "documents", "doc_id", "text", "source")
    return mixing.mix_sources(documents, keep=["doc_id"]).select("doc_id", "mix.*")
