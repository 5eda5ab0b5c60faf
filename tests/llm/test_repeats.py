import random
from collections import Counter

import pytest

from cohortlens.llm import repeats


def brute_force(rows):
    """Remember every string seen so far."""
    seen, out = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: row[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - repeats.LENGTH + 1):
            part = raw[i:i + repeats.LENGTH]
            if part in seen:
                gone[i:i + repeats.LENGTH] = b"\1" * repeats.LENGTH
            seen.add(part)
        out[doc_id] = bytes(b for b, g in zip(raw, gone) if not g)
    return out


@pytest.mark.parametrize("seed, block, batch", [(1, 1 << 23, 100_000), (2, 150, 20)])
def test_equals_brute_force(spark, monkeypatch, seed, block, batch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    monkeypatch.setattr(repeats, "BATCH_CONTEXTS", batch)
    rng = random.Random(seed)  # random letters with shared passages, made up for the test
    passages = ["".join(rng.choices("abcdé \n", k=n)) for n in (99, 100, 101, 130, 250, 600)] + ["ab" * 120, "x" * 300]
    rows = []
    for i in range(120):
        parts = [rng.choice(passages)[rng.randrange(20):] if rng.random() < 0.5 else "".join(rng.choices("abcdé \n", k=rng.randrange(150)))
                 for _ in range(rng.randrange(6))]
        rows.append((i * 7 % 120, "".join(parts)))
    rows += [(500, rows[3][1]), (501, rows[3][1]), (502, None), (503, "")]
    own = "".join(rng.choices("abcdé \n", k=300))
    rows += [(600, own), (600, own), (601, f"before {own[80:220]} after")]  # a repeated row, and a part of it
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, start int")
    got = repeats.remove_repeats(docs).collect()
    expected = brute_force(rows)
    assert sorted(r.doc_id for r in got) == sorted(doc_id for doc_id, _ in rows)
    for r in got:
        assert bytes(r.kept) == expected[r.doc_id]
        assert r.n_bytes - sum(s.end - s.start for s in r.spans) == len(expected[r.doc_id])


def test_common_lines_are_not_compared_in_one_go(spark, monkeypatch):
    compare, most = repeats._compare, 30

    def watched(batches):
        sides = Counter()
        for batch in batches:
            sides.update(batch["side"].to_pylist())
            assert max(sides.values()) <= most
            yield from compare(iter([batch]))

    monkeypatch.setattr(repeats, "BATCH_CONTEXTS", most)
    monkeypatch.setattr(repeats, "_compare", watched)
    rng = random.Random(5)  # random letters around one common line, made up for the test
    line = "".join(rng.choices("abcdefgh", k=130))
    rows = [(i, "".join(rng.choices("abcdefgh", k=90)) + line + "".join(rng.choices("abcdefgh", k=90))) for i in range(80)]
    expected = brute_force(rows)
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == expected


def test_odd_tables(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = "".join(random.Random(9).choices("abcdefgh", k=300))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (1, text[::-1]), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, len(r.kept)) for r in repeats.remove_repeats(docs).collect()) == [
        (0, 300), (1, 300), (1, 300), (1, 300), (2, 0)]
