import random
import re

from pyspark.sql import functions as F

from cohortlens.llm import jobs, quality


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w in set(windows) if windows.count(w) > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_plain_counts(spark):
    rng = random.Random(6)  # random texts from few words, made up for the test
    texts = ["".join(rng.choices(["a", "b", "cé", "#", " ", " ", "\n", "\t", "\xa0", "😀"], k=rng.randrange(90))) for _ in range(400)]
    texts += [None, "", "one", "one two", "a b c a b c", "x " * 5000, "\n\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("words", F.lit(1))
    for r in quality.text_statistics(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_statistics(texts[r.doc_id]), texts[r.doc_id]


def test_learns_a_conjunction(spark):
    rng = random.Random(7)
    rows = [(i, *(rng.random() for _ in quality.MEASURES)) for i in range(3000)]
    labelled = spark.createDataFrame(rows, ["doc_id", *quality.MEASURES]).withColumn(
        "quality", (~((F.col("mean_word") > 0.7) & (F.col("digits_share") <= 0.4))).cast("int"))
    found = labelled.withColumn("poor", quality.verdict(quality.learn_rules(labelled)).isNotNull())
    assert found.where((F.col("quality") == 0) != F.col("poor")).count() < 90


def test_held_out_quality(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.judge_documents(docs, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1"), "doc_id")
    good = judged.where("quality = 1 AND NOT base_failed").agg(F.avg(F.col("kept").cast("double"))).first()[0]
    poor = judged.where("quality = 0").agg(F.avg(F.col("kept").cast("double"))).first()[0]
    assert good > 0.97 and poor < 0.3


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality.judge_documents(docs, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
