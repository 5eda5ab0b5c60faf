"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut a text into tokens that cover the same bytes.  Tokens whose
bytes overlap are linked.  For every pair of ids that is linked somewhere, the
corpus keeps a posting: bitmaps of the documents that hold it.  The first
bitmap says which documents hold the pair at all; the others are the binary
digits of how many further links each of them has.  Counting bits gives the
number of documents and links of a pair, and walking the postings backwards
gives every document the scores of its own links.

Documents are numbered within blocks.  Bitmaps of different blocks never
overlap, so joining them is a matter of adding up their counts.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.bpe import SPACES, Vocabulary
from cohortlens.llm.common import stored

#: Documents, and pieces of text, in a block at most.
BLOCK_DOCUMENTS, BLOCK_PIECES = 1 << 15, 1 << 20
#: Distinct pieces that a worker remembers before it starts a new block and forgets them.
REMEMBERED_PIECES = 200_000

#: A pair of ids is stored as first id * PAIR_BASE + second id.
PAIR_BASE = 1 << 20

#: Where both tokenizers end a token: before a space that follows other than white space.
CUT = re.compile(f"(?<=[^{SPACES}])(?= +[^ ])")

ALIGNED = ("doc_id {kind}, block bigint, place int, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
           "groups_sha256 string, pair bigint, digit int, n_documents int, documents binary")


class PieceModel:
    """A sentencepiece model, as read from its file; cheap to send to tasks."""

    def __init__(self, model: bytes):
        self.model, self._processor = model, None

    def __getstate__(self):
        return self.model

    def __setstate__(self, model):
        self.__init__(model)

    @classmethod
    def read(cls, path: str) -> PieceModel:
        with open(path, "rb") as file:
            return cls(file.read())

    @property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        if self._processor is None:
            self._processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        return self._processor

    def tokens(self) -> list[bytes]:
        """The bytes of each id."""
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        return [bytes([int(piece[3:5], 16)]) if self.processor.is_byte(number)
                else piece.replace("▁", " ").encode() for number, piece in enumerate(pieces)]


class Pieces(dict):
    """Numbers of pieces of text, and per number how the tokens of both sides correspond."""

    def __init__(self, first: Vocabulary, second: PieceModel):
        super().__init__()
        self.first, self.second = first, second
        self.bytes_a, self.bytes_b = first.tokens().to_pylist(), second.tokens()
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.sizes: list[tuple[int, int, int, int]] = []  # tokens of both sides, groups, links
        self.groups: list[str | None] = []
        self.links: list[np.ndarray] = []

    def __missing__(self, piece: str) -> int:
        """Aligns a new piece, which starts with a space; its groups are None where bytes differ."""
        a, b = self.first.encode(piece).tolist(), self.second.processor.encode(piece[1:])
        links, groups = [], []
        if b"".join(map(self.bytes_b.__getitem__, b)) == piece.encode():
            i = j = group_i = group_j = 0
            end_a, end_b = len(self.bytes_a[a[0]]), len(self.bytes_b[b[0]])
            while True:
                links.append(a[i] * PAIR_BASE + b[j])
                at = end_a - end_b
                if at <= 0:
                    i += 1
                if at >= 0:
                    j += 1
                if at == 0:
                    groups.append(f"{','.join(map(str, a[group_i:i]))}|{','.join(map(str, b[group_j:j]))}")
                    group_i, group_j = i, j
                    if i == len(a):
                        break
                end_a += len(self.bytes_a[a[i]]) if at <= 0 else 0
                end_b += len(self.bytes_b[b[j]]) if at >= 0 else 0
        number = self[piece] = len(self.groups)
        self.sizes.append((len(a), len(b), len(groups), len(links)))
        self.groups.append(";".join(groups) if groups else None)
        self.links.append(np.array(links, np.int64))
        return number

    def of_text(self, text: str | None) -> tuple[np.ndarray, str]:
        """Numbers of the pieces of a text and the groups of its tokens; nothing where bytes differ."""
        if text:
            numbers = np.fromiter(map(self.__getitem__, CUT.split(" " + text)), np.int64)
            groups = list(map(self.groups.__getitem__, numbers.tolist()))
            if None not in groups:
                return numbers, ";".join(groups)
        return np.empty(0, np.int64), ""

    def postings(self, numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pair, document and number of links, ordered by pair and document."""
        places = np.repeat(np.arange(len(numbers)), [len(own) for own in numbers])
        held, times = np.unique(np.concatenate(numbers) * BLOCK_DOCUMENTS + places, return_counts=True)
        pieces, places = held // BLOCK_DOCUMENTS, held % BLOCK_DOCUMENTS
        used, pieces = np.unique(pieces, return_inverse=True)
        links = [self.links[number] for number in used.tolist()]
        sizes = np.array([len(own) for own in links], np.int64)
        starts = np.append(0, np.cumsum(sizes))[pieces]
        sizes = sizes[pieces]
        at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        keys = np.concatenate(links or [np.empty(0, np.int64)])[at] * BLOCK_DOCUMENTS + np.repeat(places, sizes)
        order = np.argsort(keys)
        keys, times = keys[order], np.repeat(times, sizes)[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
        keys = keys[first]
        return keys // BLOCK_DOCUMENTS, keys % BLOCK_DOCUMENTS, np.add.reduceat(times, first) if len(first) else times


def pack_bitmaps(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """One bitmap of places per key, for ordered keys: the keys, the number of places and the bitmap.

    A bitmap is stored as the list of its places in two bytes each, or bit by
    bit where that is shorter.
    """
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    sizes = np.diff(np.append(starts, len(keys)))
    listed = places.astype("<u2")
    width = (int(places.max()) // 8 + 1) if len(places) else 0
    crowded = np.flatnonzero(2 * sizes > width)
    lengths = 2 * sizes
    lengths[crowded] = width
    parts, done = [], 0
    for number in crowded.tolist():
        start, end = int(starts[number]), int(starts[number] + sizes[number])
        bits = np.zeros(8 * width, bool)
        bits[places[start:end]] = True
        parts += [listed[done:start].tobytes(), np.packbits(bits, bitorder="little").tobytes()]
        done = end
    data = b"".join([*parts, listed[done:].tobytes()])
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return keys[starts], sizes, pa.Array.from_buffers(pa.binary(), len(sizes), [
        None, pa.py_buffer(offsets), pa.py_buffer(data)])


def unpack_bitmaps(bitmaps: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """The places of all bitmaps, one bitmap after another."""
    data, out = bitmaps.to_pylist(), []
    for bitmap, size in zip(data, sizes.tolist()):
        out.append(bitmap if len(bitmap) == 2 * size else np.flatnonzero(np.unpackbits(
            np.frombuffer(bitmap, np.uint8), bitorder="little")).astype("<u2").tobytes())
    return np.frombuffer(b"".join(out), "<u2").astype(np.int64)


def align_documents(docs: DataFrame, first: Vocabulary, second: PieceModel) -> DataFrame:
    """Aligns every whole text; returns rows of documents and, apart from them, of postings.

    Rows with ``n_a`` are documents, one per input row: ``doc_id``, their
    ``place`` in a ``block``, numbers of tokens, groups and links, and the
    digest of the groups (``a1,a2|b1;a3|b2,b3``).  A text that is null or empty,
    or whose tokens don't give back its bytes, has none, and '' for the digest.

    Rows with ``pair`` are postings, one per block and binary digit: the ids of
    the pair as one number, and the bitmap of documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast((first, second))
    schema = ALIGNED.format(kind=docs.schema["doc_id"].dataType.simpleString())

    types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    names, kinds = zip(*(field.rsplit(" ", 1) for field in schema.split(", ")))

    def batch_of(length: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[name], types[kind]) if name in columns else pa.nulls(length, types[kind])
             for name, kind in zip(names, kinds)], names)

    def rows_of_block(block: int, pieces: Pieces, ids: list, numbers: list[np.ndarray], digests: list[str]):
        sizes = np.append(np.array(pieces.sizes, np.int64).reshape(-1, 4), [[0] * 4], axis=0)
        ends = np.cumsum([len(own) + 1 for own in numbers])  # an empty piece ends every document
        sizes = np.add.reduceat(sizes[np.concatenate([part for own in numbers for part in (own, [-1])])],
                                np.append(0, ends[:-1]), axis=0)
        yield batch_of(len(ids), doc_id=ids, block=np.full(len(ids), block), place=np.arange(len(ids)),
                       n_a=sizes[:, 0], n_b=sizes[:, 1], n_groups=sizes[:, 2], n_links=sizes[:, 3],
                       groups_sha256=digests)
        pairs, places, links = pieces.postings(numbers)
        further = links - 1
        for digit in range(int(further.max(initial=0)).bit_length() + 1):
            held = further >> digit - 1 & 1 == 1 if digit else further >= 0
            keys, sizes, bitmaps = pack_bitmaps(pairs[held], places[held])
            for low in range(0, len(keys), 1 << 16):
                part = slice(low, low + (1 << 16))
                yield batch_of(len(keys[part]), block=np.full(len(keys[part]), block), pair=keys[part],
                               digit=np.full(len(keys[part]), digit), n_documents=sizes[part],
                               documents=bitmaps[part])

    def align(batches):
        pieces = Pieces(*shared.value)
        block, size, ids, numbers, digests = TaskContext.get().partitionId() << 20, 0, [], [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                own, groups = pieces.of_text(text.as_py())
                ids.append(doc_id)
                numbers.append(own)
                digests.append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                size += len(own)
                if size >= BLOCK_PIECES or len(ids) == BLOCK_DOCUMENTS or len(pieces) > REMEMBERED_PIECES:
                    yield from rows_of_block(block, pieces, ids, numbers, digests)
                    block, size, ids, numbers, digests = block + 1, 0, [], [], []
                    if len(pieces) > REMEMBERED_PIECES:
                        pieces.forget()
        if ids:
            yield from rows_of_block(block, pieces, ids, numbers, digests)

    return stored(docs.select("doc_id", "text").mapInArrow(align, schema), "aligned-tokens")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Per pair of ids: in how many documents it is linked, how often, and whether no other pair of ``a_id`` is in more.

    Columns: ``pair``, ``a_id``, ``b_id``, ``in_documents``, ``in_links``, ``best``.
    """
    weight = F.expr("if(digit = 0, 1L, shiftleft(1L, digit - 1))")
    pairs = aligned.where("pair IS NOT NULL").groupBy("pair").agg(
        F.sum(F.expr("if(digit = 0, n_documents, 0)")).alias("in_documents"),
        F.sum(F.col("n_documents") * weight).alias("in_links"))
    return (pairs.withColumn("a_id", F.expr(f"cast(pair div {PAIR_BASE} AS int)"))
            .withColumn("b_id", F.expr(f"cast(pair % {PAIR_BASE} AS int)"))
            .withColumn("best", F.col("in_documents") == F.max("in_documents").over(Window.partitionBy("a_id")))
            .select("pair", "a_id", "b_id", "in_documents", "in_links", "best"))


def score_documents(aligned: DataFrame) -> DataFrame:
    """Adds to every document ``n_best``, its links that are the best of their first id, and ``count_sum``,
    the documents that share a link with it, summed over its links."""
    def add(table: pa.Table) -> pa.Table:
        sizes, digits = table["n_documents"].to_numpy(), table["digit"].to_numpy()
        places = unpack_bitmaps(table["documents"], sizes)
        links = np.where(digits == 0, 1, 1 << np.maximum(digits - 1, 0).astype(np.int64))
        # Sums of whole numbers in double precision are exact up to 2 ** 53.
        best = np.bincount(places, np.repeat(links * table["best"].to_numpy(), sizes))
        total = np.bincount(places, np.repeat(links * table["in_documents"].to_numpy(), sizes))
        return pa.table({"block": np.full(len(total), table["block"][0].as_py()),
                         "place": np.arange(len(total), dtype=np.int32),
                         "n_best": best.astype(np.int64), "count_sum": total.astype(np.int64)})

    scores = (aligned.where("pair IS NOT NULL").select("pair", "block", "digit", "n_documents", "documents")
              .join(count_pairs(aligned).select("pair", "in_documents", "best"), "pair").drop("pair")
              .groupBy("block").applyInArrow(add, "block bigint, place int, n_best bigint, count_sum bigint"))
    documents = aligned.where("place IS NOT NULL").select(
        "doc_id", "block", "place", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    return documents.join(scores, ["block", "place"], "left").drop("block", "place").fillna(0, ["n_best", "count_sum"])
