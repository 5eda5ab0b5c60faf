from pyspark.sql import functions as F

from cohortlens.llm import jobs
from cohortlens.llm.decontamination import Benchmark, leaks_column

# Made-up questions.
QUESTION = "A train leaves the station with 40 people and then 40 more get on while Anna reads for 3 hours. How many now?"
ITEMS = [(1, QUESTION), (2, "What is the capital of the moon"), (3, None), (4, ""), (5, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"), (1, QUESTION)]


def test_finds_changed_questions_and_leaves_others(spark):
    changed = QUESTION.replace("40", "65").replace("Anna", "Boris").replace("3 hours", "7 days")
    rows = [(1, f"Before it. {QUESTION} After it."), (2, f"so {changed}"), (3, QUESTION.replace("40 more", "41 more")),
            (4, "what is the CAPITAL of the moon?!"), (5, "What is the capital of France"), (6, None), (7, ""),
            (8, "7 8 9 3 2 1 7 7 8 9 9 1 2 3 4 5 6 5 4 4"), (9, "x 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"), (10, "word " * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = {r.doc_id: {x.item_id for x in r.found} for r in docs.select("doc_id", leaks_column(F.col("text"), items).alias("found")).collect()}
    assert found == {1: {1}, 2: {1}, 3: set(), 4: {2}, 5: set(), 6: set(), 7: set(), 8: set(), 9: {5}, 10: set()}
    none = spark.createDataFrame([], "item_id long, text string")
    assert docs.select(F.size(leaks_column(F.col("text"), none)).alias("n")).agg(F.sum("n")).first()[0] == 0


def test_names_that_start_sentences_and_long_copies():
    # Made-up questions.
    apples = "Tom has 5 red apples. Tom gives 2 apples to Anna. How many apples does Tom have now?"
    copied = f"{QUESTION} Then the train drives on along the river for the whole night and nobody leaves it until 40 of them wake up."
    short = "Where is the capital of the moon"
    items = Benchmark([(1, apples), (2, copied), (3, short)])
    changed = apples.replace("Tom", "Bill").replace("Anna", "Jane").replace("5", "9").replace("2", "4")
    found = items.leaks([changed, changed.replace("does Bill", "does Fred"), copied.replace("40 more", "41 more"),
                         short.replace("Where", "What"), f"So {apples}"])
    assert [[item for item, _ in own] for own in found] == [[1], [], [2], [], [1]]


def test_documents_that_hold_a_passage(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").collect()
    items = spark.read.parquet(f"{sf01}/benchmark.parquet").collect()
    expected = {(d.doc_id, i.item_id) for d in docs for i in items if i.text in (d.text or "")}
    found = {(r.doc_id, r.item_id) for r in jobs.find_benchmark_leaks(spark, sf01).collect()}
    assert expected and expected <= found
    texts = {d.doc_id: " ".join(d.text.split()).lower() for d in docs if d.text}
    for doc_id, item_id in found - expected:  # the rest share at least a long run of words
        words = next(i.text for i in items if i.item_id == item_id).lower().split()
        assert any(" ".join(words[a:a + 8]) in texts[doc_id] for a in range(len(words)))
