import numpy as np
from pyspark.sql import functions as F

from cohortlens.llm import jobs, language
from cohortlens.llm.language import language_column, learn_languages


def test_mixed_and_odd_texts(spark):
    # Made-up training sentences in three languages.
    docs = spark.createDataFrame(
        [("en", "the house and the garden with the old tree that was there"), ("fr", "les maisons dans le jardin avec les arbres qui étaient là"),
         ("ru", "дом и сад где было старое дерево"), (None, "nothing"), ("en", None)] * 3, "lang string, text string")
    model = learn_languages(docs)
    assert model.languages == ["en", "fr", "ru"]
    mixed = "the old house with the garden there. дом где было дерево старое. the tree and the garden"
    rows = [(1, mixed), (2, None), (3, ""), (4, "12 !? 34"), (5, "漢字"), (6, "les arbres dans le jardin " * 5000)]
    found = {r.doc_id: r.found for r in spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", language_column(F.col("text"), model, spark).alias("found")).collect()}
    assert [s.lang for s in found[1].spans] == ["en", "ru", "en"]
    assert mixed[found[1].spans[1].start:found[1].spans[1].end] == "дом где было дерево старое"
    assert all((found[i].lang, found[i].score) == ("und", 0.0) for i in (2, 3, 4))
    assert found[5].lang in model.languages
    assert (found[6].lang, found[6].score) == ("fr", 1.0)


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    found = jobs.predict_language(spark, sf01).join(docs, "doc_id").where("held_out AND lang_pred <> 'und'")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_nothing_to_learn_from(spark):
    model = learn_languages(spark.createDataFrame([], "lang string, text string"))
    docs = spark.createDataFrame([("some text",)], "text string")
    assert docs.select(language_column(F.col("text"), model, spark).alias("x")).first().x.lang == "und"


def test_trigrams_of_few_texts_are_held_at_once(monkeypatch):
    counts = np.random.default_rng(1).integers(1, 50, (2, language.TRIGRAMS + len(language.SCRIPTS)))
    model = language.LanguageModel({"aa": counts[0], "bb": counts[1]})
    texts = ["", "12", *(f"word{i} and more of them, number {i}" * (i % 5) for i in range(200)), ""]  # made up
    together = model.spans(texts)
    held, trigrams = [], language._trigrams
    monkeypatch.setattr(language, "_trigrams", lambda own: held.append(sum(map(len, own))) or trigrams(own))
    monkeypatch.setattr(language, "TRIGRAM_CHARS", 500)
    assert model.spans(texts) == together
    assert max(held) <= 500
