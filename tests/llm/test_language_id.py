"""Language identification: held-out accuracy, and odd rows made up for the test."""

from quarry.llm.language_id import document_languages, identify_language, learn_profiles
from quarry.sources.tables import read_table


def test_held_out_accuracy(spark, sf001):
    got = document_languages(spark, sf001).join(read_table(spark, sf001, "documents"), "doc_id").where("held_out").collect()
    assert len(got) > 200
    assert sum(r.lang == r.lang_pred for r in got) / len(got) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_rows(spark):
    rows = [("xx", "the cat and the dog"), ("yy", "der hund und die katze"), (None, "el gato"), ("xx", None), ("yy", "")]
    learned = learn_profiles(spark.createDataFrame(rows, "lang string, text string"))
    texts = ["THE DOG AND THE CAT", "die Katze", None, "", "12 — %!", "Ж", "the " * 200_000, "the dog", "the dog"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, language int")
    got = [r.language.lang for r in identify_language(docs, learned).collect()]
    assert got == ["xx", "yy", "und", "und", "und", "xx", "xx", "xx", "xx"]
    nothing = learn_profiles(spark.createDataFrame([], "lang string, text string"))
    assert {r.language.lang for r in identify_language(docs, nothing).collect()} == {"und"}
