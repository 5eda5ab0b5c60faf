import corpus_pipeline
from cohortlens.llm import jobs


def test_each_stage_takes_effect(spark, sf001):
    # Made-up documents: a copy, a benchmark item, an address and one without letters.
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    plain = "this is a plain text about the house and the garden with trees in it"
    rows = [(1, plain, "en", "s", 0), (2, plain, None, "s", 0), (3, f"so it says {item} and ends", "en", "s", 0),
            (4, "write to someone@example.org about the other matter", None, "s", 0), (5, "12 34", "en", "s", 0), (6, None, "en", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[1, 2, 3, 4], [1, 3, 4], [1, 4], [1, 4]]
    masked = {r.doc_id: r for r in docs.collect()}[4]
    assert (masked.text, masked.lang, masked.n_chars) == ("write to [EMAIL] about the other matter", "en", 39)
    tokens = corpus_pipeline.tokenize(spark, docs, sf001).collect()
    assert {r.doc_id: r.ids for r in tokens}[1] == jobs.vocabulary().encode(plain).tolist()


def test_near_copies_are_told_by_text(spark, sf001):
    # Made-up documents: a repeated row, and an identifier with a copy and a text of its own.
    plain, own, third = ("this is a plain text about the house and the garden", "quite another story of ships that sail at night",
                         "nobody else wrote about the mountain and its snow")
    rows = [(1, plain), (1, plain), (2, plain), (2, own), (3, own), (4, third), (4, third), (None, plain), (None, plain)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, docs, sf001).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == sorted([(0, plain), (0, plain), (1, plain), (2, own), (4, third)])


def test_texts_without_copies_stay_where_they_are_read(spark, sf001):
    # Made-up documents, too many to send the list of copies to every task.
    docs = spark.createDataFrame([(1, "a plain text"), (2, "a plain text"), (3, "another one")], "doc_id long, text string")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        left = corpus_pipeline.drop_near_copies(spark, docs, sf001)
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in left.collect()) == [1, 3]
    finally:
        spark.conf.set(threshold, before)
    in_place, moved = plan.split("Union", 1)[1].split("\n   +- ", 1)
    assert "Exchange" not in in_place and "Exchange" in moved


def test_whole_run(spark, sf001):
    assert 0 < corpus_pipeline.run(spark, sf001).count() < spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_documents_without_any_known_language_stay(spark, sf001):
    # Made-up documents with columns that a stage could use for itself.
    rows = [(1, "a text of nobody's language", None, "x", "k"), (2, "другой текст", None, "y", "l"), (3, "12", None, "z", "m")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, predicted string, key string")
    left = corpus_pipeline.identify_language(spark, docs, sf001)
    assert sorted(map(tuple, left.collect())) == rows[:2]
    left = corpus_pipeline.drop_near_copies(spark, left, sf001)
    assert sorted(map(tuple, left.collect())) == rows[:2]


def test_empty_table(spark, sf001):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0
