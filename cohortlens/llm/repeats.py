"""Removal of long byte strings that occurred earlier in a corpus.

Every string of ``LENGTH`` bytes contains one anchor, the part of it with the
smallest hash, so equal strings have equal anchors at the same place.  Only
contexts of anchors that occur again are compared:

1. Contexts that repeat an earlier context as a whole are repeats throughout.
2. The suffixes of the others are sorted by groups of equal Lyndon prefixes
   (see :mod:`cohortlens.llm.suffix_order`), which puts equal strings side by side.

Anchors with too many contexts for one comparison, such as those of a line in
a third of all documents, have the hash of each string looked up instead.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import stored
from cohortlens.llm.suffix_order import suffix_ranks

#: Bytes of a string that must not occur twice.
LENGTH = 100
ANCHOR = 32
#: Bytes beside the anchor that every string has on one of its sides.
SIDE = (LENGTH - ANCHOR) // 2
#: Bytes of a text handled at once; positions in a block fit the low bits of a hash.
BLOCK_BYTES = 1 << 23
#: Bits that tell which contexts need comparing.
FILTER_BITS, PIECE_BITS = 1 << 26, 1 << 16
#: Contexts compared at once; the strings of anchors with more are told apart by their hashes.
BATCH_CONTEXTS = 100_000
#: Neighbouring strings compared at once, which bounds memory.
COMPARED_STRINGS = 100_000

_FACTOR = 0x2545F4914F6CDD1D
_BYTES = np.array([int.from_bytes(hashlib.md5(bytes([b])).digest()[:8], "little") | 1 for b in range(256)], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(30)


class Contexts:
    """Runs of string starts with the same anchor in one block of text."""

    def __init__(self, text: bytes):
        codes = _BYTES[np.frombuffer(text, np.uint8)]
        hashes, factor, size = codes, _FACTOR, 1
        while size < ANCHOR:
            hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
            factor, size = factor * factor % 2**64, 2 * size
        hashes = _mix(hashes)
        least = hashes & np.uint64(2**64 - 2**24) | np.arange(len(hashes), dtype=np.uint64)
        size, span = 1, LENGTH - ANCHOR + 1
        while 2 * size <= span:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        if span > size:
            least = np.minimum(least[:size - span], least[span - size:])
        at = (least & np.uint64(2**24 - 1)).astype(np.int64)
        self.first = np.flatnonzero(np.diff(at, prepend=-1))
        self.end = np.append(self.first[1:], len(at))
        self.at = at[self.first]
        self.anchor = hashes[self.at]
        # Sums of bytes times powers give the hash of any part of the text.
        powers = np.full(len(codes), _FACTOR, np.uint64)
        powers[0] = 1
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * np.cumprod(powers))])
        back = np.full(len(codes) + 1, pow(_FACTOR, -1, 2**64), np.uint64)
        back[0] = 1
        self._back = np.cumprod(back)

    def part(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self._sums[end] - self._sums[start]) * self._back[start])

    def whole(self) -> np.ndarray:
        """Hash of each context with the place of its anchor."""
        return _mix(self.part(self.first, self.end + LENGTH - 1) + (self.at - self.first).astype(np.uint64))


def _blocks(batches):
    """``(doc_id, tie, offset, bytes)`` of the texts, in blocks that overlap by one string less a byte."""
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            raw = (text.as_py() or "").encode("utf-8", "replace")
            tie = zlib.crc32(raw)
            for offset in range(0, len(raw) - LENGTH + 1, BLOCK_BYTES):
                yield doc_id, tie, offset, raw[offset:offset + BLOCK_BYTES + LENGTH - 1]


def _place(offset: int, first: np.ndarray, tie: int) -> np.ndarray:
    """Position in the text, then the text's checksum, which tells texts with the same identifier apart."""
    return (first + offset) << 32 | tie


def _bit(doc_id, place: np.ndarray) -> np.ndarray:
    return (_mix(place.astype(np.uint64) * np.uint64(_FACTOR) + np.array(doc_id, np.int64).astype(np.uint64))
            % np.uint64(FILTER_BITS)).astype(np.int64)


def _find_contexts(batches):
    names = ["anchor", "context", "doc_id", "place", "starts"]
    for doc_id, tie, offset, text in _blocks(batches):
        found = Contexts(text)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.anchor.view(np.int64)), pa.array(found.whole().view(np.int64)),
             pa.array(np.full(len(found.at), doc_id, np.int64)), pa.array(_place(offset, found.first, tie)),
             pa.array((found.end - found.first).astype(np.int32))], names)


def _wanted(found: Contexts, doc_id, place: np.ndarray, bits: np.ndarray, crowded: np.ndarray, inside: bool) -> np.ndarray:
    """Contexts that the filter names and whose anchor is (``inside``) or is not a crowded one."""
    bit = _bit(doc_id, place)
    use = np.flatnonzero(bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
    return use[np.isin(found.anchor[use].view(np.int64), crowded) == inside]


def _crowded_strings(wanted, crowded: np.ndarray):
    """Task function: hash and place of each string in the wanted contexts of crowded anchors."""
    def find(batches):
        names = ["anchor", "string", "doc_id", "place"]
        for doc_id, tie, offset, text in _blocks(batches):
            found = Contexts(text)
            use = _wanted(found, doc_id, _place(offset, found.first, tie), wanted.value, crowded, True)
            if len(use):
                size = found.end[use] - found.first[use]
                start = np.arange(size.sum()) + np.repeat(found.first[use] - np.cumsum(size) + size, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(found.anchor[use], size).view(np.int64)),
                     pa.array(found.part(start, start + LENGTH).view(np.int64)),
                     pa.array(np.full(len(start), doc_id, np.int64)), pa.array(_place(offset, start, tie))], names)
    return find


def _compared(wanted, crowded: np.ndarray):
    """Task function: the text around the other anchors of wanted contexts, once for each side of the anchor."""
    def find(batches):
        names = ["side", "doc_id", "place", "before", "starts", "text"]
        for doc_id, tie, offset, text in _blocks(batches):
            found = Contexts(text)
            use = _wanted(found, doc_id, _place(offset, found.first, tie), wanted.value, crowded, False)
            first, end, at = found.first[use], found.end[use], found.at[use]
            middle = np.clip(at - SIDE + 1, first, end)  # starts before it have SIDE bytes left of the anchor
            for a, b, left in ((first, middle, SIDE), (middle, end, 0)):
                some = b > a
                a, b, anchor = a[some], b[some], at[some]
                if len(a):
                    side = found.part(anchor - left, anchor - left + SIDE + ANCHOR) + np.uint64(left)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(side.view(np.int64)), pa.array(np.full(len(a), doc_id, np.int64)),
                         pa.array(_place(offset, a, tie)), pa.array((anchor - a).astype(np.int32)),
                         pa.array((b - a).astype(np.int32)),
                         pa.array([text[i:j + LENGTH - 1] for i, j in zip(a, b)], pa.binary())], names)
    return find


def _same_strings(codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the string at each place equals that at the place before."""
    strings = np.lib.stride_tricks.sliding_window_view(codes, LENGTH)
    same = np.zeros(len(places), bool)
    for at in range(1, len(places), COMPARED_STRINGS):
        later = places[at:at + COMPARED_STRINGS]
        same[at:at + len(later)] = (strings[later] == strings[places[at - 1:at - 1 + len(later)]]).all(axis=1)
    return same


def repeated_starts(side, before, starts, texts, source) -> np.ndarray:
    """Which strings of each context occur in an earlier row: a row of flags by bytes before the anchor.

    Rows with the same ``source`` are one context of a document that is there several times.
    """
    flags = np.zeros((len(side), LENGTH - ANCHOR + 1), bool)
    # Rows with the same text are compared once, by the first of them.
    firsts: dict[tuple, int] = {}
    like = np.array([firsts.setdefault(key, row) for row, key in enumerate(zip(side.tolist(), before.tolist(), texts))])
    unlike = np.unique(like)
    _, kind, kinds = np.unique(side[unlike], return_inverse=True, return_counts=True)
    rows = unlike[kinds[kind] > 1]
    if len(rows):
        rows = rows[np.argsort(side[rows], kind="stable")]
        collection = np.unique(side[rows], return_inverse=True)[1]
        sizes = np.array([len(texts[row]) for row in rows])
        first = np.cumsum(sizes + 2) - sizes - 1  # each text has a 0 on both sides
        codes = np.zeros((sizes + 2).sum(), np.int16)
        place = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        codes[place] = np.frombuffer(b"".join(texts[row] for row in rows), np.uint8) + np.int16(1)
        ranks = suffix_ranks(codes, np.repeat(collection, sizes + 2))

        count = starts[rows]
        owner = np.repeat(np.arange(len(rows)), count)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        order = np.lexsort((ranks[first[owner] + offset], collection[owner]))
        owner, offset = owner[order], offset[order]
        new = ~_same_strings(codes, first[owner] + offset) | (np.diff(collection[owner], prepend=-1) != 0)
        earliest = np.minimum.reduceat(rows[owner], np.flatnonzero(new))[np.cumsum(new) - 1]
        flags[rows[owner], before[rows[owner]] - offset] = source[earliest] != source[rows[owner]]
    # What a copy of an earlier row holds is there already, all of it.
    reach = np.arange(flags.shape[1])
    held = (reach <= before[:, None]) & (reach > (before - starts)[:, None])
    return flags[like] | held & (source[like] != source)[:, None]


def _compare(batches):
    """Spans of repeated strings; rows come sorted by side, document and place."""
    def spans(table: pa.Table) -> pa.RecordBatch:
        side, doc, place, before, starts = (table[c].to_numpy() for c in ("side", "doc_id", "place", "before", "starts"))
        several = np.flatnonzero(np.isin(side, side[1:][side[1:] == side[:-1]]))
        order = several[np.lexsort((place[several], doc[several]))]
        texts = table["text"].take(pa.array(order)).to_pylist()
        source = np.cumsum((np.diff(doc[order], prepend=0) != 0) | (np.diff(place[order], prepend=0) != 0))
        flags = (repeated_starts(side[order], before[order], starts[order], texts, source) if len(order)
                 else np.zeros((0, 1), bool))
        edges = np.diff(np.pad(flags[:, ::-1].astype(np.int8), ((0, 0), (1, 1))), axis=1)  # starts in text order
        (row, a), (_, b) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        shift = before[order][row] - (LENGTH - ANCHOR)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[order][row]), pa.array(place[order][row] & 0xFFFFFFFF),
             pa.array((place[order][row] >> 32) + a + shift), pa.array((b - a).astype(np.int64))],
            ["doc_id", "tie", "start", "starts"])

    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = pa.concat_tables([waiting, table]) if waiting else table
        if len(waiting) >= BATCH_CONTEXTS:
            side = waiting["side"].to_numpy()
            cut = int(np.searchsorted(side, side[-1]))  # the last group may go on
            if cut:
                yield spans(waiting.slice(0, cut))
                waiting = waiting.slice(cut)
    if waiting:
        yield spans(waiting)


def _bits(needed: DataFrame) -> np.ndarray:
    """A filter of fixed size for the contexts to compare."""
    def positions(batches):
        for batch in batches:
            bit = _bit(batch["doc_id"].to_numpy(), batch["place"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(bit // PIECE_BITS), pa.array(bit % PIECE_BITS)], ["piece", "bit"])

    def pack(table: pa.Table) -> pa.Table:
        flags = np.zeros(PIECE_BITS, np.uint8)
        flags[table["bit"].to_numpy()] = 1
        return pa.table({"piece": table["piece"][:1], "bits": [np.packbits(flags, bitorder="little").tobytes()]})

    out = np.zeros(FILTER_BITS // 8, np.uint8)
    pieces = out.reshape(-1, PIECE_BITS // 8)
    for row in (needed.select("doc_id", "place").mapInArrow(positions, "piece bigint, bit bigint").distinct()
                .groupBy("piece").applyInArrow(pack, "piece bigint, bits binary").collect()):
        pieces[row.piece] = np.frombuffer(row.bits, np.uint8)
    return out


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``tie`` (checksum of the text), ``start`` and ``starts``:
    runs of positions whose strings also start earlier."""
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    by_anchor, by_context = Window.partitionBy("anchor"), Window.partitionBy("anchor", "context")
    contexts = (texts.mapInArrow(_find_contexts, "anchor bigint, context bigint, doc_id bigint, place bigint, starts int")
                .repartition("anchor")
                .withColumn("again", F.rank().over(by_context.orderBy("doc_id", "place")) > 1)
                .withColumn("lowest", F.min("context").over(by_anchor))
                .withColumn("highest", F.max("context").over(by_anchor))
                .withColumn("crowded", F.when(F.count("*").over(by_anchor) > BATCH_CONTEXTS, F.col("anchor")))
                .where("again OR lowest <> highest").select("doc_id", "place", "starts", "again", "crowded"))
    contexts = stored(contexts, "contexts")
    wanted = docs.sparkSession.sparkContext.broadcast(_bits(contexts.where("NOT again")))
    crowded = np.array([r.crowded for r in contexts.where("NOT again AND crowded IS NOT NULL")
                        .select("crowded").distinct().collect()], np.int64)
    partly = (texts.mapInArrow(_compared(wanted, crowded), "side bigint, doc_id bigint, place bigint, before int, starts int, text binary")
              .repartition("side").sortWithinPartitions("side")
              .mapInArrow(_compare, "doc_id bigint, tie bigint, start bigint, starts bigint"))
    whole = contexts.where("again").select("doc_id", F.col("place").bitwiseAND(0xFFFFFFFF).alias("tie"),
                                           F.shiftright("place", 32).alias("start"), F.col("starts").cast("long"))
    spans = whole.unionByName(partly)
    if len(crowded):
        strings = stored(texts.mapInArrow(_crowded_strings(wanted, crowded),
                                          "anchor bigint, string bigint, doc_id bigint, place bigint"), "strings")
        first = (strings.groupBy("anchor", "string").agg(F.min(F.struct("doc_id", "place")).alias("first"))
                 .select("first.doc_id", "first.place"))
        spans = spans.unionByName(strings.join(first, ["doc_id", "place"], "left_anti").select(
            "doc_id", F.col("place").bitwiseAND(0xFFFFFFFF).alias("tie"), F.shiftright("place", 32).alias("start"),
            F.lit(1).cast("long").alias("starts")))
    return spans


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a ``LENGTH``-byte string that also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` or before it in the
    same one.  Returns per row ``doc_id``, ``n_bytes``, ``spans`` (maximal
    removed runs of bytes, end exclusive) and ``kept``, the remaining bytes.
    A null text counts as empty.  Rows without ``doc_id`` stay whole and make
    nothing a repeat; rows that repeat both identifier and text count as one.
    """
    spans = (repeated_spans(docs).groupBy("doc_id", "tie")
             .agg(F.sort_array(F.collect_list(F.struct("start", "starts"))).alias("found")))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, runs in zip(texts.to_pylist(), found):
            removed, kept, done = [], [], 0
            if runs.is_valid:
                start, size = (runs.values.field(f).to_numpy() for f in ("start", "starts"))
                end = np.maximum.accumulate(start + size + LENGTH - 1)
                new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
                removed = list(zip(start[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist()))
            for a, b in removed:
                kept.append(text[done:a])
                done = b
            out.append({"spans": [{"start": a, "end": b} for a, b in removed], "kept": b"".join([*kept, text[done:]])})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(out, pa.struct([("spans", pa.list_(span)), ("kept", pa.binary())]))

    result = F.arrow_udf(cut, "struct<spans:array<struct<start:bigint,end:bigint>>,kept:binary>").asNondeterministic()
    return (texts.withColumn("tie", F.crc32("text")).join(spans, ["doc_id", "tie"], "left")
            .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), result("text", "found").alias("cut"))
            .select("doc_id", "n_bytes", "cut.spans", "cut.kept"))
