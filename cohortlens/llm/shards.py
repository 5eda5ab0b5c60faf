"""Sharding through fixed virtual slots.

Records hash into a fixed number of slots and a map assigns slots to shards.
Balancing shards edits the map, not the records' hashes, so only the records
of the slots that moved change their shard.  Each edit is a new version.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VIRTUAL_SLOTS = 4096
#: Difference between the largest and smallest shard, as a share of the mean, that ends balancing.
EVEN_ENOUGH = 0.001


def rebalance(sizes: dict[int, int], owners: list[int], shards: int) -> list[int]:
    """Edit a slot-to-shard map until the shards' sizes are near equal.

    Each step moves one slot from the largest to the smallest shard, the one
    that narrows their difference most; slots of removed shards move first.
    """
    owners = list(owners)
    loads, slots = [0] * shards, [dict() for _ in range(shards)]
    homeless = []
    for slot, shard in enumerate(owners):
        if shard < shards:
            loads[shard] += sizes.get(slot, 0)
            slots[shard][slot] = sizes.get(slot, 0)
        else:
            homeless.append(slot)
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(heap)
    for slot in sorted(homeless, key=lambda s: -sizes.get(s, 0)):
        load, shard = heapq.heappop(heap)
        owners[slot], loads[shard] = shard, load + sizes.get(slot, 0)
        slots[shard][slot] = sizes.get(slot, 0)
        heapq.heappush(heap, (loads[shard], shard))
    while True:
        high, low = max(range(shards), key=loads.__getitem__), min(range(shards), key=loads.__getitem__)
        gap = loads[high] - loads[low]
        if gap <= EVEN_ENOUGH * sum(loads) / shards:
            return owners
        movable = {slot: size for slot, size in slots[high].items() if 0 < size < gap}
        if not movable:
            return owners
        slot = min(movable, key=lambda s: (abs(gap - 2 * movable[s]), s))
        slots[low][slot] = slots[high].pop(slot)
        owners[slot], loads[high], loads[low] = low, loads[high] - movable[slot], loads[low] + movable[slot]


def write_map(spark: SparkSession, path: str, version: int, owners: list[int]) -> None:
    """Add a version of the slot-to-shard map to the ones under ``path``."""
    rows = [(slot, shard) for slot, shard in enumerate(owners)]
    spark.createDataFrame(rows, "virtual_slot int, shard int").coalesce(1).write.parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One version of the map: ``virtual_slot``, ``shard``."""
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{path}/version={version}")


def with_virtual_slot(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text plus 16 for the record), ``text_crc32``, ``virtual_slot``.

    A null text counts as empty.  Rows with the same ``doc_id`` share a slot.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(VIRTUAL_SLOTS)).cast("int").alias("virtual_slot"))


def shard_documents(docs: DataFrame, shards: int, map_path: str) -> DataFrame:
    """Put documents into ``shards`` shards of near equal size.

    Version 0 of the map under ``map_path`` deals the slots out in turn;
    version 1 has the edits that the slots' bytes ask for.  Adds to
    :func:`with_virtual_slot` the ``shard`` and ``slot``, the record's place
    in its shard, counted from 0 without gaps.  Only counts and bytes of the
    virtual slots, whose number is fixed, reach the driver.
    """
    spark = docs.sparkSession
    records = with_virtual_slot(docs)
    totals = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    first = [slot % shards for slot in range(VIRTUAL_SLOTS)]
    write_map(spark, map_path, 0, first)
    write_map(spark, map_path, 1, rebalance({r.virtual_slot: r.bytes for r in totals}, first, shards))
    rows = spark.createDataFrame([(r.virtual_slot, r.rows) for r in totals], "virtual_slot int, rows long")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    places = (read_map(spark, map_path, 1).join(rows, "virtual_slot")
              .withColumn("offset", F.coalesce(F.sum("rows").over(before), F.lit(0))).drop("rows"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (records.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(places), "virtual_slot")
            .withColumn("slot", F.col("offset") + F.col("place")).drop("offset", "place"))
