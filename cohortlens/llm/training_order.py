"""Token shards in a random but repeatable training order.

A keyed Feistel permutation gives every document its place in the order, so
no global shuffle state is needed: the same key and identifiers give the same
order on any cluster.  Each range of places becomes one shard, a file of
fixed-size records that a trainer reads in sequence or from any record on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.bpe import Vocabulary

#: Tokens of a record; each takes two bytes, low byte first.
RECORD_TOKENS = 2048
#: Bytes of a record in a shard file: its tokens and a closing line feed.
STRIDE = 2 * RECORD_TOKENS + 1
#: UTF-8 bytes of text that make up a shard, on average.
SHARD_TEXT_BYTES = 32 << 20
ROUNDS = 6


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The places of 0 <= index < size in a keyed order of all ``size`` numbers.

    The Feistel network permutes the next even power of two; numbers that
    land outside the range walk on until they are back inside.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for turn in range(ROUNDS):
            mixed = right + np.uint64((key * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03) % 2**64)
            mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed ^ mixed >> np.uint64(31)) & low
        return left << half | right

    out = network(index.astype(np.uint64))
    while (outside := out >= np.uint64(size)).any():
        out[outside] = network(out[outside])
    return out


def ordered(docs: DataFrame, key: int) -> DataFrame:
    """``doc_id``, ``text``, its ``place`` in the order, ``tie`` and ``shard``.

    The places lie in the range of the identifiers.  Rows without an
    identifier share the place after the last; ``tie`` orders rows that share
    a place by their text.
    """
    found = docs.agg(F.min("doc_id"), F.max("doc_id"), F.sum(F.octet_length("text"))).first()
    first, last, size = found[0] or 0, found[1] or 0, found[2] or 0
    ids, shards = last - first + 2, max(1, -(-size // SHARD_TEXT_BYTES))

    def place(column: pa.Array) -> pa.Array:
        index = np.array([ids - 1 if x is None else x - first for x in column.to_pylist()], np.uint64)
        return pa.array(permute(index, ids, key).astype(np.int64))

    places = F.arrow_udf(place, "bigint").asNondeterministic()("doc_id")
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), places.alias("place"),
                        F.xxhash64("text").alias("tie"))
            .withColumn("shard", F.least(F.floor(F.col("place") / F.lit(ids / shards)), F.lit(shards - 1)).cast("int")))


def write_shards(docs: DataFrame, vocabulary: Vocabulary, path: str, key: int) -> DataFrame:
    """Write all documents as token shards under ``path`` and return where each went.

    An end token follows every document and fills the last record of a shard.
    Returns ``doc_id``, ``slot`` (place in the whole order, from 0 without
    gaps), ``shard``, ``first_token`` in the shard and ``n_tokens``.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    end = len(vocabulary.ranks())
    if end > np.iinfo(np.uint16).max:
        raise ValueError(f"records hold ids of two bytes, too few for the {end} ids of this vocabulary")
    order = ordered(docs, key)
    shards = order.agg(F.max("shard")).first()[0] or 0

    def pack(batches):
        shard, record, rest = None, 0, np.empty(0, np.uint16)

        def records(tokens, full):
            nonlocal record, rest
            if full and len(tokens) % RECORD_TOKENS:
                tokens = np.append(tokens, np.full(-len(tokens) % RECORD_TOKENS, end, np.uint16))
            n = len(tokens) // RECORD_TOKENS
            rest, whole = tokens[n * RECORD_TOKENS:], tokens[:n * RECORD_TOKENS].astype("<u2").tobytes()
            rows = [whole[i:i + 2 * RECORD_TOKENS] for i in range(0, len(whole), 2 * RECORD_TOKENS)]
            record += n
            return pa.RecordBatch.from_arrays(
                [pa.array([shard] * n, pa.int32()), pa.array(range(record - n, record), pa.int64()),
                 pa.array(rows, pa.binary())], ["shard", "record", "tokens"])

        for batch in batches:
            waiting = [rest]
            for own, text in zip(batch["shard"].to_pylist(), batch["text"].to_pylist()):
                if own != shard:
                    if shard is not None:
                        yield records(np.concatenate(waiting), True)
                    shard, record, waiting = own, 0, []
                waiting += [shared.value.encode(text).astype(np.uint16), np.array([end], np.uint16)]
            yield records(np.concatenate(waiting), False)
        if len(rest):
            yield records(rest, True)

    (order.repartitionByRange(shards + 1, "shard").sortWithinPartitions("shard", "place", "tie")
     .select("shard", "text").mapInArrow(pack, "shard int, record bigint, tokens binary")
     .sortWithinPartitions("shard", "record").select("shard", F.col("tokens").cast("string"))
     .write.partitionBy("shard").option("lineSep", "\n").text(path))

    in_shard = Window.partitionBy("shard").orderBy("place", "tie")
    sizes = order.groupBy("shard").agg(F.count("*").alias("docs"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("offset"))
    ranked = order.select("doc_id", "shard", (F.row_number().over(in_shard) - 1).alias("nth"))
    return (ranked.join(document_bounds(spark, path, end), ["shard", "nth"]).join(F.broadcast(starts), "shard")
            .select("doc_id", (F.col("offset") + F.col("nth")).alias("slot"), "shard", "first_token", "n_tokens"))


def document_bounds(spark, path: str, end: int) -> DataFrame:
    """Read the shards again: ``shard``, ``nth`` document in it, ``first_token``, ``n_tokens``."""
    def bounds(batches):
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                stored = np.frombuffer(content.as_buffer(), np.uint8).reshape(-1, STRIDE)[:, :-1]
                ends = np.flatnonzero(np.ascontiguousarray(stored).view("<u2").ravel() == end)
                firsts = np.concatenate([[0], ends[:-1] + 1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), shard, np.int32)), pa.array(np.arange(len(ends), dtype=np.int32)),
                     pa.array(firsts.astype(np.int64)), pa.array((ends - firsts).astype(np.int64))],
                    ["shard", "nth", "first_token", "n_tokens"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return (files.select(F.regexp_extract("path", r"shard=(\d+)", 1).cast("int").alias("shard"), "content")
            .mapInArrow(bounds, "shard int, nth int, first_token bigint, n_tokens bigint"))


def read_records(spark, path: str, shard: int, first: int = 0) -> np.ndarray:
    """The records of one shard from record ``first`` on, a row of token ids each."""
    content = spark.read.format("binaryFile").load(f"{path}/shard={shard}").select("content").first()[0]
    stored = np.frombuffer(content, np.uint8, offset=first * STRIDE).reshape(-1, STRIDE)[:, :-1]
    return np.ascontiguousarray(stored).view("<u2")
