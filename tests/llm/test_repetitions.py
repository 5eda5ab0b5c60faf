import hashlib
import random

import numpy as np

from cohortlens.llm import jobs, repetitions


def runs_by_definition(words):
    """Start, length and period of all runs, tried period by period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            own = words[start:start + length]
            if at > start and length >= max(6, 4 * period) and not any(
                    own[p:] == own[:-p] for p in range(1, period)):
                found.append((start, length, period))
            at += at == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_words(rng):
    """Random words in which some stretches repeat themselves, made up for the test."""
    words = [str(rng.randrange(rng.choice([1, 2, 3, 50, 1000]))) for _ in range(rng.choice([1, 5, 6, 7, 40, 300, 900]))]
    for _ in range(rng.randrange(3)):
        start = rng.randrange(len(words))
        period = rng.randrange(1, max(2, (len(words) - start) // 3))
        for at in range(start, min(len(words), start + period * rng.randrange(2, 9) + rng.randrange(period))):
            words[at] = words[start + (at - start) % period]
    return words


def test_runs_equal_their_definition():
    rng = random.Random(3)
    for _ in range(400):
        words = periodic_words(rng)
        numbers = np.array([*map(int, words), -1], np.int64)
        assert list(map(tuple, repetitions.find_runs(numbers, len(words)).tolist())) == runs_by_definition(words)


def test_texts_of_one_batch_stay_apart(spark):
    rng = random.Random(4)
    texts = [" ".join(periodic_words(rng)) for _ in range(60)] + [
        None, "", " \n\t ", "a a a a a", "a a a a a a", "  " * 8, "x\x1cy " * 7, "one two " * 200_000]
    rows = [(i, text, [i]) for i, text in enumerate(texts)] + [(3, texts[3], None), (None, "b " * 9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs array<int>").repartition(3)
    got = {row.doc_id: row for row in repetitions.find_repetitions(docs).collect()}
    assert repetitions.find_repetitions(docs).count() == len(rows)
    for doc_id, text, _ in rows[:-10]:
        words = (text or "").encode().split()
        runs = runs_by_definition(words)
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert [tuple(run) for run in got[doc_id].runs] == runs
        assert got[doc_id].collapsed.encode() == b" ".join(w for at, w in enumerate(words) if at not in dropped)
    assert got[len(texts) - 1].collapsed == "one two" and got[None].collapsed == "b"
    assert got[60].runs == [] and got[60].collapsed == ""


def test_digests_and_longest_run(spark):
    text = "z " + "a b " * 4 + "- " + "c d " * 4 + "- " + "e " * 7
    docs = spark.createDataFrame([(7, text), (8, None)], "doc_id long, text string")
    found, empty = jobs.collapse_repetitions(docs).orderBy("doc_id").collect()
    assert found[:6] == (7, 3, 1, 8, 2, 4000)
    assert found.runs_sha256 == hashlib.sha256(b"1,8,2\n10,8,2\n19,7,1\n").hexdigest()
    assert found.collapsed_sha256 == hashlib.sha256(b"z a b - c d - e").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(empty) == (8, 0, None, None, None, None, nothing, nothing)


def test_empty_table(spark):
    assert jobs.collapse_repetitions(spark.createDataFrame([], "doc_id long, text string")).count() == 0
