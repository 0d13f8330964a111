import os

import pytest
from rows import prose

import corpus_pipeline
from cohortforge.llm.simhash import keep_one_of_each


def test_one_row_of_each_group_stays(spark):
    text = prose(1, 2000)
    rows = [(1, text), (1, text), (2, text + " x"), (None, text), (3, None), (4, ""), (5, "only"), (1, prose(2, 90)), (None, "alone"), (None, "alone")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id int, text string, place int").repartition(3)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    want = {(1, text), (3, None), (5, "only"), (1, prose(2, 90)), (None, "alone")}
    assert kept.count() == 5 and {(r.doc_id, r.text) for r in kept.collect()} == want


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_stages_keep_clean_documents(spark, tmp_path):
    item = prose(1, 20)
    texts = [prose(i, 120, ("en", "de")[i % 2]) for i in range(10, 50)]
    # The credential is made up for the test.
    odd = [texts[3], texts[3].replace(" ", "  "), f"{prose(96, 60)} {item} {prose(97, 60)}", prose(98, 200) + " password=hunter2hunter2", None, "", "1 2 3"]
    langs = ["en", "de"] * 20 + ["de", "de"] + ["en"] * 5
    rows = [(i, t, langs[i], "s", len(t or ""), "extra") for i, t in enumerate(texts + odd)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs.limit(0), str(tmp_path)).columns == docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "spans"]
    left = {r.doc_id: r for r in docs.collect()}
    assert set(left) == {*range(40), 43}
    assert left[43].text == prose(98, 200) + " [secret]" and left[43].n_chars == len(left[43].text)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.where("size(ids) = length").count() == packed.count()
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(left)
