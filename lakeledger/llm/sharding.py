"""Shards of near-equal size through a fixed number of virtual slots.

Records are hashed into thousands of slots that never change.  What changes is
the map from slots to shards.  :func:`sharded` stores the first version of it;
when records or shards have been added, :func:`rebalanced` reads the latest
version and stores the next, in which few slots have moved.  Only slot
sizes reach the driver, a table of fixed length.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.sources.lakehouse import settle

SLOTS = 16_384
#: Bytes that a record takes besides its text.
RECORD_BYTES = 8


def measured(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot`` of each row.

    The size is the text's UTF-8 bytes and RECORD_BYTES; a null text counts as
    empty.  Id and text choose the slot, so rows without an id spread too.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(
        "doc_id",
        (F.octet_length(data) + F.lit(RECORD_BYTES)).cast("bigint").alias("size"),
        F.crc32(data).alias("text_crc32"),
    ).withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(slots)).cast("int"))


def edit_map(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """A shard for each slot in ``sizes``, so that the shards' sizes come near each other.

    Slots without a shard, the largest first, go to the smallest shard; empty
    ones are dealt in turn.  Then slots move from the largest to the smallest
    shard as long as that brings the two closer.
    """
    current = current or {}
    held: list[dict[int, int]] = [{} for _ in range(shards)]
    for slot, size in sizes.items():
        if current.get(slot, shards) < shards:
            held[current[slot]][slot] = size
    free = [s for s in sizes if current.get(s, shards) >= shards]
    heap = [(sum(h.values()), i) for i, h in enumerate(held)]
    heapq.heapify(heap)
    for slot in sorted(free, key=lambda s: (-sizes[s], s)):
        if not sizes[slot]:
            held[slot % shards][slot] = 0
            continue
        total, i = heap[0]
        held[i][slot] = sizes[slot]
        heapq.heapreplace(heap, (total + sizes[slot], i))
    totals = [sum(h.values()) for h in held]
    while True:
        low, high = totals.index(min(totals)), totals.index(max(totals))
        gap = totals[high] - totals[low]
        slot = min(held[high], key=lambda s: abs(gap - 2 * held[high][s]), default=None)
        if slot is None or not 0 < held[high][slot] < gap:
            break
        moved = held[high].pop(slot)
        held[low][slot] = moved
        totals[high] -= moved
        totals[low] += moved
    return {slot: i for i, h in enumerate(held) for slot in h}


def store_map(spark: SparkSession, slot_map: dict[int, int], folder: str, version: int) -> DataFrame:
    """Write ``virtual_slot, shard`` as ``version=N`` of the map in a folder and read it back; versions are never overwritten."""
    path = f"{folder.rstrip('/')}/version={version}"
    rows = spark.createDataFrame(sorted(slot_map.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def latest_map(spark: SparkSession, folder: str) -> tuple[int, dict[int, int]]:
    """Number and slots of the newest version in a folder."""
    maps = spark.read.schema("virtual_slot int, shard int, version int").parquet(folder)
    version = maps.agg(F.max("version")).first()[0]
    return version, {r["virtual_slot"]: r["shard"] for r in maps.filter(F.col("version") == version).collect()}


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> dict[int, int]:
    """Bytes of every slot, empty ones included, so that later records find a shard in any slot."""
    sizes = records.groupBy("virtual_slot").agg(F.sum("size").alias("size"))
    return dict.fromkeys(range(slots), 0) | {r["virtual_slot"]: r["size"] for r in sizes.collect()}


def placed(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add each record's ``shard`` and its place there, ``slot``, counted from 0 without gaps.

    Places are counted per virtual slot and moved behind the shard's earlier
    slots, so no task handles a whole shard.
    """
    counts = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(slot_map), "virtual_slot")
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("virtual_slot", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        records.withColumn("place", F.row_number().over(within))
        .join(F.broadcast(offsets), "virtual_slot")
        .withColumn("slot", (F.col("offset") + F.col("place") - 1).cast("bigint"))
        .drop("place", "offset")
    )


def sharded(docs: DataFrame, shards: int, folder: str) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot, shard, slot`` by a first map of near-equal bytes, stored in ``folder``.

    An empty table gets a map of empty slots and no rows.
    """
    records = settle(measured(docs), "shard-records")
    slot_map = store_map(docs.sparkSession, edit_map(slot_sizes(records), shards), folder, 1)
    return placed(records, slot_map)


def rebalanced(docs: DataFrame, shards: int, folder: str) -> DataFrame:
    """As :func:`sharded`, by the next version of the map that ``folder`` holds.

    ``docs`` are all records, old and new.  With fewer ``shards`` than before,
    the slots of those that close move to the others.
    """
    records = settle(measured(docs), "shard-records")
    version, current = latest_map(docs.sparkSession, folder)
    slot_map = edit_map(slot_sizes(records), shards, current)
    return placed(records, store_map(docs.sparkSession, slot_map, folder, version + 1))
