"""Near copies by the Jaccard similarity of word n-gram sets.

All sets follow one global order, that of their n-grams' hashes.  Two sets
that are similar enough share a known number of n-grams near their beginning.
Sets that share too few of these with any others are out.  The few n-grams that
linked sets differ in cannot break up all that they share, so some common
n-grams follow each other in both.  The rest of the sets meet where such runs
connect them, which passages that many documents quote hardly do.  Those that
meet are joined through a prefix tree: sets with the same beginning share its
overlap with the probing set, and a subtree is left as soon as the lengths that
remain cannot reach the threshold.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import stored
from cohortlens.llm.components import connected_components

#: Sets that meet in one task; larger groups are joined block by block.
GROUP_SETS = 2000
#: Buckets that narrow the documents whose sets are sent on.
DOCUMENT_BUCKETS = 1 << 23

#: Words whose hashes a worker remembers before it starts afresh.
REMEMBERED_WORDS = 200_000

_WEIGHTS = [np.uint64(w) for w in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                                   0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)]


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``words``-grams of a text.

    Words are separated by ASCII white space, A-Z count as lower case.  A
    shorter text has one n-gram of all its words; one without words has none.
    """
    found = np.fromiter(map(hashes.__getitem__, (text or "").encode("utf-8", "replace").lower().split()), np.uint64)
    if not len(found):
        return found
    return np.unique(_hashes_of_runs(found, min(words, len(found))))


def _hashes_of_runs(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` values that follow each other."""
    n = max(0, len(values) - length + 1)
    found = np.full(n, length, np.uint64)
    for at in range(length):
        found += values[at:n + at] * _WEIGHTS[at]
    return (found ^ found >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)


def most_missing(size: int, percent: int) -> int:
    """How many n-grams of a set a linked one can lack at most."""
    return size - -(-percent * size // 100)


def least_shared(size: int) -> int:
    """How many common n-grams the beginnings of linked sets hold, by the size of the smaller one."""
    return max(1, size // 5)


def least_overlap(a: int, b: int, percent: int) -> int:
    """The smallest intersection of sets of these sizes that makes a link."""
    return -(-percent * (a + b) // (100 + percent))


def common_run(size: int, percent: int) -> int:
    """How many common n-grams follow each other at least in two linked sets, by the size of the larger one.

    Of ``u`` n-grams in either set both have ``percent * u / 100``.  The ``d``
    others cut these into ``d + 1`` runs at most.
    """
    return min(len(_WEIGHTS), -(-percent * size // ((100 - percent) * size + 100)))


def runs(own: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of runs of n-grams of an ordered set; every set that it links with has one of them too."""
    shortest, longest = common_run(len(own), percent), common_run(100 * len(own) // percent, percent)
    return np.concatenate([_hashes_of_runs(own, length) for length in range(shortest, longest + 1)])


class PrefixTree:
    """Ordered sets that share their common beginnings."""

    class Node:
        __slots__ = ("part", "next", "sets", "shortest", "longest")

        def __init__(self, part, sets, size):
            self.part, self.sets, self.next = part, sets, {}
            self.shortest = self.longest = size

    def __init__(self, percent: int, vocabulary: int):
        self.percent, self.root = percent, self.Node(np.empty(0, np.int64), [], 0)
        self.root.shortest = 1 << 60
        self.held = np.zeros(vocabulary, bool)

    def add(self, number: int, own: np.ndarray) -> None:
        node, at = self.root, 0
        while True:
            node.shortest, node.longest = min(node.shortest, len(own)), max(node.longest, len(own))
            if at == len(own):
                node.sets.append(number)
                return
            below = node.next.get(int(own[at]))
            if below is None:
                node.next[int(own[at])] = self.Node(own[at:], [number], len(own))
                return
            size = min(len(below.part), len(own) - at)
            differ = np.flatnonzero(below.part[:size] != own[at:at + size])
            same = int(differ[0]) if len(differ) else size
            if same < len(below.part):  # split the node where the sets part
                upper = self.Node(below.part[:same], [], below.shortest)
                upper.longest = below.longest
                below.part = below.part[same:]
                upper.next[int(below.part[0])] = below
                node.next[int(own[at])] = below = upper
            node, at = below, at + same

    def similar(self, own: np.ndarray, skip) -> list[int]:
        """Numbers of the added sets that link with ``own``; sets that ``skip`` accepts may be left out."""
        self.held[own] = True
        size, found = len(own), []
        stack = [(node, 0, 0) for node in self.root.next.values()]
        while stack:
            node, depth, shared = stack.pop()
            if (100 * node.longest < self.percent * size or 100 * size < self.percent * node.shortest
                    or not node.next and all(map(skip, node.sets))):
                continue
            shared += int(np.count_nonzero(self.held[node.part]))
            depth += len(node.part)
            left = size - int(np.searchsorted(own, node.part[-1], side="right"))
            if shared + min(left, node.longest - depth) < least_overlap(size, node.shortest, self.percent):
                continue
            for number in node.sets:
                if shared >= least_overlap(size, depth, self.percent) and not skip(number):
                    found.append(number)
            stack += [(below, depth, shared) for below in node.next.values()]
        self.held[own] = False
        return found


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets, given in global order, that connect all linked ones.

    A pair that other links connect already needs no link of its own.
    """
    sizes = np.array([len(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]  # small numbers in the same order
    own = np.split(numbers, np.cumsum(sizes)[:-1])
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    tree, links = PrefixTree(percent, int(numbers.max()) + 1), []
    for i, grams in enumerate(own):
        for j in tree.similar(grams, lambda j, i=i: root(j) == root(i)):
            if root(i) != root(j):
                links.append((i, j))
                parent[max(root(i), root(j))] = min(root(i), root(j))
        tree.add(i, grams)
    return links


def _keys(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row the size of its set, the n-grams that a linked beginning must share, and the digest of equal sets.

    ``set_id``, the start of the digest, takes half its space.
    """
    def scan(batches):
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(text, words, hashes) for text in batch["text"].to_pylist()]
            keys = [_digest(own) if len(own) else None for own in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(own) for own in sets], pa.int64()),
                 pa.array([least_shared(-(-percent * len(own) // 100)) for own in sets], pa.int64()),
                 pa.array([key and _short(key) for key in keys], pa.int64()), pa.array(keys, pa.binary())],
                ["doc_id", "n_shingles", "needed", "set_id", "set_key"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id bigint, n_shingles bigint, needed bigint, set_id bigint, set_key binary")


def _digest(grams: np.ndarray) -> bytes:
    return hashlib.md5(grams.tobytes()).digest()


def _short(key: bytes) -> int:
    return int.from_bytes(key[:8], "little", signed=True)


def _beginnings(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The first n-grams of each set, those that linked sets must share among them.

    The j-th common n-gram of two linked sets stands at most j places plus the
    missing n-grams from the start of either.
    """
    def beginnings(batches):
        hashes = WordHashes()
        for batch in batches:
            grams, ids = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for text in batch["text"].to_pylist():
                own = shingle_set(text, words, hashes)
                if len(own):
                    first = own[:most_missing(len(own), percent) + least_shared(len(own))]
                    grams.append(first)
                    ids.append(np.full(len(first), _short(_digest(own))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(grams).view(np.int64)), pa.array(np.concatenate(ids))], ["gram", "set_id"])

    return docs.select("text").mapInArrow(beginnings, "gram bigint, set_id bigint")


def _sets(docs: DataFrame, words: int, wanted) -> DataFrame:
    """``set_key`` and the ordered set of documents in the wanted buckets."""
    def sets(batches):
        hashes = WordHashes()
        for batch in batches:
            for text, bucket in zip(batch["text"], batch["bucket"].to_pylist()):
                if wanted.value[bucket] and len(own := shingle_set(text.as_py(), words, hashes)):
                    yield pa.RecordBatch.from_arrays([pa.array([_digest(own)], pa.binary()),
                                                      pa.array([own.tobytes()], pa.binary())], ["set_key", "grams"])

    return docs.select("text", _bucket("doc_id").alias("bucket")).mapInArrow(sets, "set_key binary, grams binary")


def _runs(sets: DataFrame, percent: int) -> DataFrame:
    """The runs of each set, by its ``node``."""
    def scan(batches):
        for batch in batches:
            found = [runs(np.frombuffer(grams.as_py(), np.uint64), percent) for grams in batch["grams"]]
            if found:
                nodes = np.repeat(batch["node"].to_numpy(), [len(own) for own in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(nodes)],
                                                 ["run", "node"])

    return sets.select("node", "grams").mapInArrow(scan, "run bigint, node bigint")


def _bucket(doc_id):
    return F.pmod(F.xxhash64(F.col(doc_id).cast("long")), F.lit(DOCUMENT_BUCKETS))


def buckets_of(rows: DataFrame, column: str):
    """Broadcast flags of the buckets that hold values of an integer column."""
    found = np.zeros(DOCUMENT_BUCKETS, bool)
    found[rows.select(_bucket(column).alias("bucket")).distinct().toPandas()["bucket"].to_numpy(np.int64)] = True
    return rows.sparkSession.sparkContext.broadcast(found)


def in_buckets(column: str, buckets):
    """Whether the bucket of a value is flagged: always for the values it was made of, rarely for others."""
    def flagged(bucket: pa.Array) -> pa.Array:
        return pa.array(buckets.value[bucket.to_numpy(zero_copy_only=False)])

    return F.arrow_udf(flagged, "boolean")(_bucket(column))


def near_copies(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Groups of documents linked by similar sets of ``words``-grams.

    Two documents link if ``100 * intersection >= percent * union``.  Returns
    one row per input row: ``doc_id``, ``n_shingles`` (the size of its set)
    and ``component_id``, the smallest ``doc_id`` that links reach.  A text
    without words links with nothing.  Rows without ``doc_id`` neither link
    nor get a component.
    """
    known = docs.where("doc_id IS NOT NULL")
    rows = stored(_keys(docs, words, percent), "set-keys")
    classes = rows.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("set_id").alias("set_id"), F.first("needed").alias("needed"))

    in_gram = Window.partitionBy("gram")
    shared = stored(_beginnings(known, words, percent).repartition("gram").distinct()
                    .withColumn("n_sets", F.count("*").over(in_gram)).where("n_sets > 1").drop("n_sets"), "shared-grams")
    # Sets with the same short identifier take each other's n-grams on, which adds candidates and loses none.
    open_sets = stored(shared.groupBy("set_id").agg(F.count("*").alias("n")).join(classes, "set_id")
                       .where("n >= needed").select("set_key", F.col("first_id").alias("node")), "open-sets")
    sets = stored(_sets(known, words, buckets_of(open_sets, "node")).join(open_sets, "set_key")
                  .dropDuplicates(["set_key"]), "sets")
    meetings = connected_components(_runs(sets, percent).select(
        F.col("node").alias("a"), F.min("node").over(Window.partitionBy("run")).alias("b")))
    # Every pair of blocks of a large meeting has a task of its own.
    meetings = meetings.unionByName(meetings.select(F.col("component").alias("node"), "component").distinct())
    blocks = meetings.groupBy("component").agg(F.ceil(F.count("*") / GROUP_SETS).cast("int").alias("blocks"))
    met = (meetings.join(blocks, "component")
           .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("node", F.struct("component", F.least("block", "other").alias("low"),
                                    F.greatest("block", "other").alias("high")).alias("meeting")))

    def link(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        found = spanning_links([np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()], percent)
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": nodes[a], "b": nodes[b]})

    links = met.join(sets, "node").select("meeting", "node", "grams").groupBy("meeting").applyInArrow(
        link, "a bigint, b bigint")
    components = connected_components(links)
    groups = classes.join(components, classes["first_id"] == components["node"], "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component"))
    return (rows.join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
                    .alias("component_id")))
