"""Byte-level BPE encoding and decoding of whole texts.

A text goes to the encoder in long stretches, which end where the split pattern
of the vocabulary always ends a match.  Nothing of a text is remembered, so a
worker needs little more memory than its vocabulary.

Very long texts are cut into overlapping chunks that different tasks encode.
A chunk starts anywhere; its own matches fall in step with those of the text at
the first boundary after its start.  What lies before that point
is left to the previous chunk, which carries the same characters as overlap.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

#: How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
#: Takes a text as one match.
WHOLE_PATTERN = r"(?s).+"
#: Characters with the Unicode property White_Space.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Places where the split pattern always ends a match: before white space, and between a letter or digit and a
#: punctuation mark.  Only characters that every version of Unicode puts in the same class count.
BOUNDARY = re.compile(f"(?<=[^{SPACES}])(?=[{SPACES}])|(?<=[0-9A-Za-z\u00c0-\u00d6\u0430-\u044f\u3041-\u3096\u30a1-\u30fa"
                      r"\u4e00-\u9fa5\uac00-\ud7a3])(?=[!-/:-@\[-`{-~\u3001\u3002\uff01\uff0c\uff1f])")

#: Characters of a text that one task encodes before another takes over.
CHUNK_CHARS = 65_536
#: White space from this length on is encoded without the split pattern, which cannot take runs of any length.
LONG_SPACE = 1000
LONG_SPACES = re.compile(f"[{SPACES}]{{{LONG_SPACE},}}")


class Vocabulary:
    """Byte-pair ranks, as read from a ``.tiktoken`` file; cheap to send to tasks."""

    def __init__(self, lines: bytes):
        self.lines = lines
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def __getstate__(self):
        return self.lines

    def __setstate__(self, lines):
        self.__init__(lines)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, "rb") as file:
            return cls(file.read())

    def ranks(self) -> dict[bytes, int]:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.lines.splitlines())}

    def tokens(self) -> pa.Array:
        """The bytes of each id, at the id's position."""
        ranks = self.ranks()
        table: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        return pa.array(table, pa.large_binary())

    def _ids(self, text: str, pattern: str = SPLIT_PATTERN) -> np.ndarray:
        """Ids of a text whose matches of ``pattern`` are encoded one by one."""
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self.ranks(),
                                                         special_tokens={})
        return np.array(self._encodings[pattern].encode_ordinary(text), np.int32)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, as int32."""
        out, start = [], 0
        for run in LONG_SPACES.finditer(text):
            # The last white space goes with what follows, if anything does; the others are one match.
            last = run.end() if run.end() == len(text) else run.end() - 1
            out += [self._ids(part) for part in stretches(text[start:run.start()])]
            out.append(self._ids(text[run.start():last], WHOLE_PATTERN))
            start = last
        out += [self._ids(part) for part in stretches(text[start:] if start else text)]
        return out[0] if len(out) == 1 else np.concatenate(out)


def stretches(text: str, size: int = CHUNK_CHARS) -> Iterator[str]:
    """The text in parts of ``size`` characters or more that end where the split pattern always ends a match."""
    start = 0
    while start + size < len(text) and (end := BOUNDARY.search(text, start + size)):
        yield text[start:end.start()]
        start = end.start()
    yield text[start:] if start else text


def overlapping_chunks(text: str, size: int) -> Iterator[str]:
    """Chunks that start at multiples of ``size`` and reach to the first piece
    boundary at or after the next multiple (or the end).

    Where a piece is longer than that, chunks that would lie inside it are left
    out, so a text without any boundary is one chunk.
    """
    start = 0
    while True:
        end = BOUNDARY.search(text, start + size) if start + size < len(text) else None
        yield text[max(start - 1, 0):end.start() if end else len(text)]
        if end is None:
            return
        start = end.start() // size * size


def own_part(chunk: str, part: int) -> str:
    """The characters of a chunk that the previous chunk doesn't cover.

    Later chunks carry one character before their start, so that a boundary
    exactly at the start is seen.
    """
    if part == 0:
        return chunk
    first = BOUNDARY.search(chunk, 1)
    return chunk[first.start():] if first else ""


def _id_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``ids`` (array of int).

    A null or empty text has an empty array.  Repeated rows and null
    identifiers are kept, one result per input row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def encode_batches(batches):
        for batch in batches:
            ids = [shared.value.encode(own_part(text, part) if part else text)
                   for text, part in zip(batch["text"].to_pylist(), batch["part"].to_pylist())]
            keep = [i for i, name in enumerate(batch.schema.names) if name not in ("text",)]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in keep] + [_id_lists(ids)],
                                             [batch.schema.names[i] for i in keep] + ["ids"])

    def cut_batches(batches):
        for batch in batches:
            for doc_id, row, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "row", "text"))):
                for part, chunk in enumerate(overlapping_chunks(text, chunk_chars)):
                    yield pa.RecordBatch.from_pylist([{"doc_id": doc_id, "row": row, "part": part, "text": chunk}],
                                                     schema=chunk_schema)

    chunk_schema = pa.schema([("doc_id", pa.string() if kind == "string" else pa.int64()), ("row", pa.int64()),
                              ("part", pa.int32()), ("text", pa.string())])
    is_long = F.length("text") > chunk_chars
    short = (rows.where(~is_long).withColumn("part", F.lit(0))
             .mapInArrow(encode_batches, f"doc_id {kind}, part int, ids array<int>").select("doc_id", "ids"))
    chunks = (rows.where(is_long).withColumn("row", F.monotonically_increasing_id())
              .mapInArrow(cut_batches, f"doc_id {kind}, row bigint, part int, text string")
              .repartition("row", "part"))
    long = (chunks.mapInArrow(encode_batches, f"doc_id {kind}, row bigint, part int, ids array<int>")
            .groupBy("row").agg(F.first("doc_id").alias("doc_id"),
                                F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("parts"))
            .select("doc_id", F.flatten("parts.ids").alias("ids")))
    return short.unionByName(long)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Adds ``decoded``: the raw bytes of all ``ids`` in order.

    The bytes need not be valid UTF-8 when the ids were cut somewhere else.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    schema = StructType([*encoded.schema.fields, StructField("decoded", BinaryType())])

    def decode_batches(batches):
        tokens = shared.value.tokens()
        for batch in batches:
            ids = batch["ids"]
            taken = tokens.take(ids.flatten())
            ends = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset:taken.offset + len(taken) + 1]
            starts = ids.offsets.to_numpy() - ids.offsets[0].as_py()
            offsets = (ends[starts] if len(taken) else np.zeros(len(ids) + 1)).astype(np.int32)
            decoded = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), taken.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode_batches, schema)
