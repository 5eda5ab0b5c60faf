import random

import numpy as np
import pytest

from cohortlens.llm import near_copies as nc
from cohortlens.llm.components import connected_components


def brute_force(rows, words, percent):
    """Compare every pair of texts."""
    sets = {}
    for doc_id, text in rows:
        found = [w.lower() for w in (text or "").replace("\n", " ").split(" ") if w]
        n = min(words, len(found))
        sets[doc_id] = {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if found else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in sets}


def made_up_rows(seed):
    rng = random.Random(seed)
    line = " ".join(rng.choices("abcdefgh", k=30))
    rows = []
    for _ in range(25):
        base = rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(1, 60)) + line.split() * rng.randrange(2)
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice("XYZ")
            rows.append((len(rows) * 2, " ".join(copy)))
    return rows + [(901, None), (903, ""), (905, " \n "), (907, "one two"), (909, "One  TWO"), (911, "two one")]


@pytest.mark.parametrize("seed, group_sets", [(1, 2000), (2, 3)])
def test_equals_brute_force(spark, monkeypatch, seed, group_sets):
    monkeypatch.setattr(nc, "GROUP_SETS", group_sets)
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, set_key string")
    for words, percent in ((4, 85), (2, 60)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in nc.near_copies(docs, words, percent).collect()}
        assert got == brute_force(rows, words, percent)


def test_linked_sets_have_a_common_run():
    rng = np.random.default_rng(5)
    linked = 0
    for percent in (60, 80, 85, 95):
        for _ in range(3000):
            size = int(rng.integers(1, 120))
            all_grams = np.sort(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            lacks = rng.permutation(size)[:rng.integers(0, (100 - percent) * size // 100 + 1)]
            side = rng.integers(0, 2, len(lacks))
            a, b = np.delete(all_grams, lacks[side == 0]), np.delete(all_grams, lacks[side == 1])
            linked += len(lacks) > 0
            assert len(np.intersect1d(nc.runs(a, percent), nc.runs(b, percent)))
    assert linked > 5000


def test_quoted_passages_do_not_bring_all_texts_together(spark, monkeypatch):
    """Each text quotes a passage of the text before it, but no two are near copies."""
    rng = random.Random(7)
    passages = [[f"w{rng.randrange(10**9)}" for _ in range(100)] for _ in range(61)]
    docs = spark.createDataFrame([(i, " ".join(passages[i] + passages[i + 1] + [f"own{i}x{j}" for j in range(200)]))
                                  for i in range(60)], "doc_id long, text string")
    met = []

    def components(links):
        met.append(connected_components(links))
        return met[-1]

    monkeypatch.setattr(nc, "connected_components", components)
    assert {r.component_id for r in nc.near_copies(docs, 5, 80).collect()} == set(range(60))
    largest = met[0].groupBy("component").count().agg({"count": "max"}).first()[0]
    assert (largest or 0) < 10


def test_odd_tables(spark):
    assert nc.near_copies(spark.createDataFrame([], "doc_id long, text string"), 4, 85).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (4, "x")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in nc.near_copies(docs, 4, 85).collect())
    assert got == [(0, 0), (3, 3), (3, 3), (4, 4)]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(5, 9), (9, 5), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, 9: 5}


def test_prefix_tree_finds_what_pairs_find():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 14, 12)) for _ in range(200)]
    tree = nc.PrefixTree(70, 14)
    for i, own in enumerate(sets):
        expected = [j for j in range(i) if 100 * len(np.intersect1d(own, sets[j])) >= 70 * len(np.union1d(own, sets[j]))]
        assert sorted(tree.similar(own, lambda j: False)) == expected
        tree.add(i, own)
