"""Shards of near equal size through a fixed set of virtual slots.

A record's slot is a hash of its key and never changes. Which shard holds a slot
is written down in a small versioned map, made from the bytes in each slot.
Rebalancing edits that map: it moves as few slots as it needs, and every other
record stays where it is.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Slots that records are hashed into. All maps of a corpus share this number, so it stays fixed.
SLOTS = 8192
MAP_COLUMNS = "slot int, shard int, version int"


def slot_of(key: str = "doc_id", content: str = "text") -> Column:
    """A record's virtual slot. Records without a key go by their content, so that they spread as well."""
    unnamed = F.when(F.col(key).isNull(), F.col(content))
    return F.pmod(F.xxhash64(F.lit(0), F.col(key), unnamed), F.lit(SLOTS)).cast("int")


def byte_size(text: str = "text") -> Column:
    """Bytes of the UTF-8 text and one more for the record's end; 1 for a null text."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def slot_bytes(docs: DataFrame, size: Column, content: str = "text") -> dict[int, int]:
    """Bytes in each slot that holds records; at most ``SLOTS`` numbers."""
    return {r.slot: r.size for r in docs.groupBy(slot_of(content=content).alias("slot")).agg(F.sum(size).alias("size")).collect()}


def assign_slots(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """A first map: slots from the largest down, each to the shard with the fewest bytes."""
    loads = [(0, s) for s in range(shards)]
    owner = {}
    for slot in sorted(range(SLOTS), key=lambda x: (-sizes.get(x, 0), x)):
        load, shard = heapq.heappop(loads)
        owner[slot] = shard
        heapq.heappush(loads, (load + sizes.get(slot, 0), shard))
    return owner


def rebalance(owner: dict[int, int], sizes: dict[int, int], shards: int, tolerance: float = 0.02) -> dict[int, int]:
    """An edited map for ``shards`` shards, in which few slots move.

    Slots of shards that no longer exist move first. Then the fullest shard gives to the
    emptiest the largest slot that narrows their gap, until all shards are within
    ``tolerance`` of the mean or no move helps."""
    owner = dict(owner)
    loads = [sum(sizes.get(s, 0) for s, o in owner.items() if o == shard) for shard in range(shards)]
    for slot in sorted((s for s, o in owner.items() if o >= shards), key=lambda s: -sizes.get(s, 0)):
        owner[slot] = loads.index(min(loads))
        loads[owner[slot]] += sizes.get(slot, 0)
    mean = sum(loads) / shards
    while True:
        full, empty = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[full] - loads[empty]
        fitting = [s for s, o in owner.items() if o == full and 0 < sizes.get(s, 0) <= gap / 2]
        if loads[full] <= mean * (1 + tolerance) and loads[empty] >= mean * (1 - tolerance) or not fitting:
            return owner
        slot = max(fitting, key=lambda s: (sizes[s], -s))
        owner[slot] = empty
        loads[full] -= sizes[slot]
        loads[empty] += sizes[slot]


def store_map(spark: SparkSession, path: str, owner: dict[int, int], version: int) -> DataFrame:
    """Writes a map as the next version beside the earlier ones, which stay readable."""
    rows = [(slot, shard, version) for slot, shard in sorted(owner.items())]
    spark.createDataFrame(rows, MAP_COLUMNS).coalesce(1).write.mode("errorifexists").parquet(f"{path}/v{version}")
    return read_map(spark, path, version)


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_COLUMNS).parquet(f"{path}/v{version}")


def with_shard(docs: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Adds ``shard`` to every record. The map has a fixed number of rows and goes to every executor."""
    owner = F.broadcast(slot_map.select(F.col("slot").alias("_slot"), "shard"))
    return docs.drop("shard").join(owner, slot_of() == F.col("_slot")).drop("_slot")


def with_position(docs: DataFrame, slot_map: DataFrame, content: str = "text") -> DataFrame:
    """Adds the virtual slot, the shard and each record's position in its shard, from 0 without gaps.

    Positions follow the virtual slots and, within one, the doc_id. Counts per slot
    give each slot its first position, so only the records of one slot are sorted together."""
    slotted = docs.withColumn("virtual_slot", slot_of(content=content))
    counts = slotted.groupBy("virtual_slot").count().join(F.broadcast(slot_map), F.col("virtual_slot") == F.col("slot"))
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("slot")) - F.col("count")
    starts = counts.select("slot", "shard", before.alias("start"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")) - 1
    placed = slotted.withColumn("within", within).join(F.broadcast(starts), F.col("virtual_slot") == F.col("slot")).drop("slot")
    return placed.withColumn("position", F.col("start") + F.col("within")).drop("start", "within")
