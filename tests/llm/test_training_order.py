import uuid

import numpy as np

from cohortlens.llm import jobs, training_order as order
from cohortlens.session import run_dir


def test_permutation():
    for size in (1, 2, 3, 100, 1000, 65537):
        places = order.permute(np.arange(size), size, key=7)
        assert sorted(places) == list(range(size))
    assert not np.array_equal(order.permute(np.arange(1000), 1000, 7), order.permute(np.arange(1000), 1000, 8))


def test_shards_hold_every_document_in_order(spark, monkeypatch):
    monkeypatch.setattr(order, "SHARD_TEXT_BYTES", 40_000)
    rows = [(i * 3, f"text number {i} é\n" * (i % 30), "x") for i in range(600)] + [(None, "a", "x"), (None, None, "x"), (5, "long " * 9000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string")
    words, path = jobs.vocabulary(), run_dir(spark, uuid.uuid4().hex)
    placed = order.write_shards(docs, words, path, key=3).collect()
    assert sorted(r.slot for r in placed) == list(range(len(rows)))
    texts = {i: t or "" for i, t, _ in rows if i is not None}
    shards = {s: order.read_records(spark, path, s).ravel() for s in {r.shard for r in placed}}
    assert len(shards) > 3
    for r in placed:
        if r.doc_id is not None:
            ids = shards[r.shard][r.first_token:r.first_token + r.n_tokens]
            assert np.array_equal(ids, words.encode(texts[r.doc_id]))
            assert shards[r.shard][r.first_token + r.n_tokens] == 50256
    some = next(iter(shards))
    assert np.array_equal(order.read_records(spark, path, some, 1).ravel(), shards[some][order.RECORD_TOKENS:])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert order.write_shards(docs, jobs.vocabulary(), run_dir(spark, uuid.uuid4().hex), 1).count() == 0
