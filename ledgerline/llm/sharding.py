"""Sharding by fixed virtual slots.

Records are hashed into thousands of slots that never change. A small versioned table maps slots
to shards; balancing and resizing edit that table and move whole slots, never single records.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import cut
from ledgerline.session import checkpoint_dir, new_run_id

SLOTS = 4096
SlotMap = dict[int, int]


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Rows (stored) with their number from 0 in their group, counted in two steps: within a piece of
    the group, then over the pieces, so that no task holds a whole large group."""
    pieces = rows.withColumn("_piece", F.pmod(F.xxhash64(*order, F.lit("piece")), F.lit(256)))
    before = pieces.groupBy(group, "_piece").agg(F.count("*").alias("_n")).withColumn(
        "_before", F.sum("_n").over(Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)))
    inside = F.row_number().over(Window.partitionBy(group, "_piece").orderBy(*order)) - 1
    return (pieces.withColumn("_inside", inside).join(before.drop("_n"), [group, "_piece"])
            .withColumn(name, F.coalesce("_before", F.lit(0)) + F.col("_inside")).drop("_piece", "_inside", "_before"))


def assign_slots(rows: DataFrame, key: list[str], slots: int = SLOTS) -> DataFrame:
    """Rows (stored) with ``virtual_slot``, a hash of the key columns.

    Rows repeated in full have the same key; each further copy is hashed with its number, so that
    a row repeated over a third of the table spreads over all slots.
    """
    copies = rows.groupBy(*key).agg(F.count("*").alias("_copies")).filter("_copies > 1")
    if copies.isEmpty():
        return rows.withColumn("virtual_slot", F.pmod(F.xxhash64(*key, F.lit(0)), F.lit(slots)).cast("int"))
    marked = cut(rows.withColumn("_row", F.monotonically_increasing_id()).withColumn("_key", F.xxhash64(*key)))
    return (numbered(marked, "_key", ["_row"], "_copy")
            .withColumn("virtual_slot", F.pmod(F.xxhash64(*key, F.col("_copy").cast("int")), F.lit(slots)).cast("int"))
            .drop("_row", "_key", "_copy"))


def slot_sizes(rows: DataFrame, size_col: str) -> dict[int, int]:
    """Bytes per virtual slot; at most one entry per slot reaches the driver."""
    return {r["virtual_slot"]: r["bytes"] for r in rows.groupBy("virtual_slot").agg(F.sum(size_col).alias("bytes")).collect()}


def balanced_map(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> SlotMap:
    """A first map: the largest slot left goes to the shard with the fewest bytes."""
    load = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        held, shard = heapq.heappop(load)
        placed[slot] = shard
        heapq.heappush(load, (held + sizes.get(slot, 0), shard))
    return placed


def rebalanced_map(current: SlotMap, sizes: dict[int, int], shards: int) -> SlotMap:
    """The next version of a map for new sizes or another number of shards.

    Slots of removed shards are placed anew; then the largest slot that narrows the gap moves from
    the fullest to the emptiest shard until none does. All other slots stay where they are.
    """
    placed = {slot: shard for slot, shard in current.items() if shard < shards}
    held = [0] * shards
    for slot, shard in placed.items():
        held[shard] += sizes.get(slot, 0)
    for slot in sorted(current.keys() - placed.keys(), key=lambda s: (-sizes.get(s, 0), s)):
        placed[slot] = min(range(shards), key=lambda s: (held[s], s))
        held[placed[slot]] += sizes.get(slot, 0)
    while True:
        full, empty = max(range(shards), key=lambda s: held[s]), min(range(shards), key=lambda s: held[s])
        gap = held[full] - held[empty]
        moves = [slot for slot, shard in placed.items() if shard == full and 0 < sizes.get(slot, 0) < gap]
        if not moves:
            return placed
        slot = min(moves, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        placed[slot] = empty
        held[full] -= sizes[slot]
        held[empty] += sizes[slot]


def store_map(spark, path: str, version: int, placed: SlotMap, sizes: dict[int, int]) -> DataFrame:
    """Write one version of a map (version, virtual_slot, shard, bytes) under ``path`` and read it back."""
    rows = [(slot, shard, sizes.get(slot, 0)) for slot, shard in sorted(placed.items())]
    spark.createDataFrame(rows, "virtual_slot int, shard int, bytes long").coalesce(1).write.parquet(f"{path}/version={version}")
    return load_map(spark, path, version)


def load_map(spark, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path}/version={version}").select(F.lit(version).alias("version"), "virtual_slot", "shard", "bytes")


def shard_records(records: DataFrame, key: list[str], size_col: str, shards: int, map_path: str | None = None,
                  slots: int = SLOTS) -> DataFrame:
    """The narrow records with virtual_slot, shard and slot, the record's place in its shard counted from 0.

    Shards get near equal bytes: no two differ by more than the smallest slots of the fuller one.
    The map's first version is stored under ``map_path`` (a new folder beside the checkpoints if
    not given). Nulls in the key are values like any other; an empty table gives no rows.
    """
    spark = records.sparkSession
    stored = cut(records)
    placed_in = cut(assign_slots(stored, key, slots))
    sizes = slot_sizes(placed_in, size_col)
    path = map_path or f"{checkpoint_dir(spark)}/slot-map-{new_run_id()}"
    versioned = store_map(spark, path, 1, balanced_map(sizes, shards, slots), sizes)
    counts = placed_in.groupBy("virtual_slot").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1))
    starts = versioned.select("virtual_slot", "shard").join(counts, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(before, F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*key)) - 1
    return placed_in.withColumn("_inside", inside).join(F.broadcast(starts), "virtual_slot").withColumn(
        "slot", F.col("_start") + F.col("_inside")).drop("_start", "_inside")
