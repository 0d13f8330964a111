from pyspark.sql import functions as F
from rows import documents, prose

from cohortforge.llm.language import detect_language, train_dictionaries


def test_held_out_texts_and_odd_rows(spark):
    teach = [(prose(i, 60, lang), lang) for i in range(30) for lang in ("en", "de")] + [(None, "en"), ("", "fr"), ("text", None)]
    dictionaries = train_dictionaries(spark.createDataFrame(teach, "text string, lang string"), sample_texts=10)
    assert sorted(dictionaries) == ["de", "en"]
    asked = [prose(i, 40, lang) for i in range(100, 130) for lang in ("en", "de")] + [None, "", "12 34", prose(9, 9000, "de")]
    got = {r.doc_id: r.language for r in detect_language(documents(spark, asked), dictionaries).collect()}
    right = sum(got[i].lang == ("en", "de")[i % 2] for i in range(60))
    assert right >= 58 and got[63].lang == "de"
    assert all(got[i].lang == "und" and got[i].rejected and got[i].score == 0 for i in (60, 61, 62))
    assert all(0 <= r.score <= 1 for r in got.values())


def test_without_labels_all_is_undetermined(spark):
    docs = documents(spark, ["some text"]).withColumn("lang", F.lit(None).cast("string"))
    assert detect_language(docs, train_dictionaries(docs)).first().language.lang == "und"


def test_copies_of_a_text_take_one_place(spark):
    rows = [(f"text {i}", "en") for i in range(5) for _ in range(20)]
    sample = train_dictionaries(spark.createDataFrame(rows, "text string, lang string"), sample_texts=5)["en"]
    assert sorted(sample.decode().split("\n")) == ["", *(f"text {i}" for i in range(5))]


def test_an_open_language_is_rejected_at_any_length(spark):
    same = {"aa": prose(1, 500).encode(), "bb": prose(1, 500).encode()}
    docs = documents(spark, [prose(2, n) for n in (1, 3, 10, 100, 5000)])
    assert {(r.language.lang, r.language.score, r.language.rejected) for r in detect_language(docs, same).collect()} == {("aa", 0.0, True)}
    assert not any(r.language.rejected for r in detect_language(docs, same, min_margin=0.0).collect())
