import hashlib
import os
import random
import tracemalloc

import tiktoken

from cohortlens.llm import bpe, jobs


def reference(words):
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=words.ranks(), special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    # Random mixtures of odd characters, made up for the test.
    rng = random.Random(5)
    alphabet = list("ab'stré 1٣² \n\t\r\x1c\x85　!,<|>") + ["  ", "\n\n", "'ll", "漢字", "😀", "word "]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(300)]
    texts += ["", None, "x" * 5000, " " * 3000, "<|endoftext|>", "a " * 3000 + "b" * 900]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(1, texts[1], "again"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    words = jobs.vocabulary()
    tik = reference(words)
    for size in (50, 10_000):
        encoded = bpe.encode_documents(docs, words, chunk_chars=size)
        got = bpe.decode_documents(encoded, words).collect()
        assert len(got) == len(rows)
        by_id = {i: t or "" for i, t, _ in rows}
        for row in got:
            assert row.ids == tik.encode_ordinary(by_id[row.doc_id])
            assert bytes(row.decoded) == by_id[row.doc_id].encode()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode_documents(bpe.encode_documents(docs, jobs.vocabulary()), jobs.vocabulary()).count() == 0


def test_job_digests(spark, sf001):
    tik = reference(jobs.vocabulary())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = jobs.encode_decode(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = tik.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_white_space_of_any_length():
    words = jobs.vocabulary()
    tik = reference(words)
    for size in (999, 1001, 30_000):
        for text in (" " * size + "a", "b" + "\n" * size + "a", "\t " * size, " " * size):
            assert words.encode(text).tolist() == tik.encode_ordinary(text)
    assert len(words.encode("\n" * 3_000_000 + "a")) > 1


def test_long_texts_and_control_characters():
    words = jobs.vocabulary()
    tik = reference(words)
    for text in ("\x1c" * 1001, "\x1d" * 1500 + " a", "It's 12 o'clock, \u6f22\u5b57\u3002 \n\n" * 20_000):
        assert words.encode(text).tolist() == tik.encode_ordinary(text)


def test_encoded_words_are_not_kept():
    words = jobs.vocabulary()
    words.encode("a")
    tracemalloc.start()
    try:
        for start in range(0, 90_000, 1000):
            words.encode(" ".join(map(str, range(start, start + 1000))))
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()


def test_texts_without_white_space_are_not_copied():
    for text in ("漢字。" * 200_000, "x" * 500_000, "漢字" * 300_000):
        chunks = list(bpe.overlapping_chunks(text, 10_000))
        assert sum(map(len, chunks)) < 1.1 * len(text)
        assert "".join(bpe.own_part(chunk, part) for part, chunk in enumerate(chunks)) == text
