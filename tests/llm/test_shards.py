import random
import uuid
import zlib

from cohortlens.llm.shards import rebalance, shard_documents
from cohortlens.session import run_dir


def test_sizes_near_equal_and_places_gapless(spark):
    rng = random.Random(2)
    rows = [(i, "é" * rng.randrange(200), "x") for i in range(20_000)] + [(20_000, None, None), (20_000, "again", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = shard_documents(docs, 40, run_dir(spark, uuid.uuid4().hex)).collect()
    assert len(got) == len(rows)
    places, sizes = {}, {}
    for r in got:
        places.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
    assert sorted(places) == list(range(40))
    assert all(sorted(own) == list(range(len(own))) for own in places.values())
    assert max(sizes.values()) < 1.01 * min(sizes.values())
    by_id = {r.doc_id: r for r in got}
    assert by_id[7].size == len(rows[7][1].encode()) + 16
    assert by_id[7].text_crc32 == zlib.crc32(rows[7][1].encode())


def test_balancing_moves_few_slots_and_empties_removed_shards():
    rng = random.Random(3)
    sizes = {slot: rng.randrange(1000) for slot in range(4096)}
    first = rebalance(sizes, [slot % 40 for slot in range(4096)], 40)
    grown = rebalance(sizes, first, 41)
    assert sum(a != b for a, b in zip(first, grown)) < 400
    assert set(rebalance(sizes, grown, 39)) == set(range(39))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shard_documents(docs, 40, run_dir(spark, "empty")).count() == 0
