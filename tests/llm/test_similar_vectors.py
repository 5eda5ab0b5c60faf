import numpy as np

from cohortlens.llm import cover_tree, jobs, similar_vectors


def linked_by_definition(vectors, least_cosine):
    """Counts of similar vectors and the smallest row that links reach, from all pairs."""
    linked = vectors @ vectors.T >= least_cosine
    np.fill_diagonal(linked, False)
    root, before = np.arange(len(vectors)), None
    while not np.array_equal(root, before):
        before = root
        root = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
    return linked.sum(axis=1), root


def crowds(rng, dimensions):
    """Random vectors in groups of different width, made up for the test."""
    groups = [rng.normal(size=dimensions) + width * rng.normal(size=(rng.integers(1, 60), dimensions))
              for width in rng.choice([0, .01, .1, .3, 1], rng.integers(1, 7))]
    return rng.permutation(np.concatenate(groups))


def test_walk_finds_all_pairs():
    rng = np.random.default_rng(2)
    for trial in range(60):
        vectors = cover_tree.unit_vectors(crowds(rng, rng.choice([1, 2, 3, 8, 64])))
        least = [.9, .99, .5, .2][trial % 4]
        order, levels = cover_tree.build(vectors, least)
        assert sorted(order) == list(range(len(vectors)))
        vectors = vectors[order]
        counts, root = cover_tree.similar_pairs(cover_tree.CoverTree(vectors, levels), None, least)
        expected = linked_by_definition(vectors, least)
        assert (counts == expected[0]).all() and (root == expected[1]).all()


def test_groups_equal_all_pairs_over_many_parts(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "PART_VECTORS", 20)
    monkeypatch.setattr(similar_vectors, "SAMPLE_VECTORS", 15)
    rng = np.random.default_rng(3)
    vectors = np.concatenate([crowds(rng, 8) for _ in range(4)]).astype(np.float32)
    ids = rng.permutation(len(vectors)) * 3
    rows = [(int(i), v.tolist(), 1) for i, v in zip(ids, vectors)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None, 1.0], [float("inf"), 1.0]]
    rows += [(10_000 + i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, part int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors.similar_vectors(table, .9).collect()}
    by_id = np.argsort(ids)
    counts, root = linked_by_definition(cover_tree.unit_vectors(vectors[by_id].astype(float)), .9)
    expected = {int(ids[at]): (int(n), int(ids[by_id[r]])) for at, n, r in zip(by_id, counts, root)}
    assert got == expected | {10_000 + i: (0, 10_000 + i) for i in range(len(odd))}


def test_repeated_rows_and_short_vectors(spark):
    rows = [(5, [1.0, 0.0]), (5, [1.0, 0.0]), (5, [0.0, 2.0]), (4, [3.0]), (9, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<double>")
    got = sorted(map(tuple, similar_vectors.similar_vectors(table, .9).collect()))
    assert got == [(4, 2, 4), (5, 1, 5), (5, 2, 4), (5, 2, 4), (9, 1, 5)]


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert similar_vectors.similar_vectors(table, .9).count() == 0


def test_job(spark, sf001):
    rows = jobs.group_similar_vectors(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/embeddings.parquet").count()
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
