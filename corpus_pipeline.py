"""Prepare a corpus of documents for training, in stages.

Each stage takes a Spark session, the documents the stage before has kept and
the folder with the other tables.  Its result is written to the folder named by
`spark.checkpoint.dir` and read back, so a lost executor never costs more than
the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.llm import decontamination, language, packing, secrets, simhash
from cohortforge.llm.queries import read_table, tokenizer_file
from cohortforge.llm.texts import free_name
from cohortforge.runtime import scratch_path
from cohortforge.sources import snapshots

REDACTED = "[secret]"


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters, and those whose language the compressed sizes leave open."""
    name = free_name(docs, "language")
    found = language.detect_language(docs, language.train_dictionaries(docs), name)
    return found.where(~found[name].rejected).select(*[found[c] for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group with close fingerprints.

    Of rows that repeat that id, the one with the smallest text hash stays.
    """
    return simhash.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    name = free_name(docs, "overlap")
    found = decontamination.find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark", "item_id", "text"), name)
    return found.where(F.size(found[name].hit_spans) == 0).select(*[found[c] for c in docs.columns])


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    name = free_name(docs, "secrets")
    evidence = secrets.train_randomness(secrets.labelled_samples(docs))
    found = secrets.find_secrets(docs, evidence, name, redacted=REDACTED)
    clean = {"text": found[name].clean_text}
    if "n_chars" in docs.columns:
        changed = F.size(found[name].spans) > 0
        length = F.length(found[name].clean_text).cast(docs.schema["n_chars"].dataType)
        clean["n_chars"] = F.when(changed, length).otherwise(found["n_chars"])
    return found.select(*[clean.get(c, found[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token pieces, with their ids and places in training sequences."""
    pieces = packing.tokenised_pieces(docs, tokenizer_file(), with_ids=True)
    return packing.best_fit(pieces, ["doc_id", "piece", "ids_crc32"])


STAGES = [
    ("language_identification", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("secret_redaction", redact_secrets),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages, in order, to the table `documents`.

    Returns the training sequences' pieces: token `ids` by `sequence_id` and `offset`.
    A stage's table is deleted once the next one is written.
    """
    docs, earlier = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet"), None
    for name, stage in STAGES:
        kept, path = stage(spark, docs, sf_dir), scratch_path(spark, name)
        kept.write.parquet(path)
        if earlier:
            snapshots.delete(spark, earlier)
        docs, earlier = spark.read.schema(kept.schema).parquet(path), path
    return docs
