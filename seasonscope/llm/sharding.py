"""Byte-balanced sharding through fixed virtual slots.

Every record hashes into one of a few thousand virtual slots. Only the slots are
placed on shards: a slot map says where each slot lives. The map is a small
versioned table. Rebalancing edits it, moving just the slots that overload a
shard, so most records stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 4096


def virtual_slot(key: str, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame, key: str, size: str, slots: int = SLOTS) -> DataFrame:
    """Rows and bytes of each occupied slot: (virtual_slot, rows, bytes)."""
    return (records.groupBy(virtual_slot(key, slots).alias("virtual_slot"))
            .agg(F.count("*").alias("rows"), F.sum(F.col(size).cast("long")).alias("bytes")))


def edit_slot_map(loads: DataFrame, shards: int, current: DataFrame | None = None,
                  tolerance: float = 0.01) -> DataFrame:
    """The next slot map (virtual_slot, shard) for the given slot loads.

    Slots keep their shard of the ``current`` map while that shard stays within
    ``tolerance`` of the mean load. The rest, and slots the map does not know, go
    one by one, largest first, to the shard with the least bytes at that moment.
    Both inputs have at most one row per virtual slot, whatever the corpus size.
    """
    if current is None:
        placed = loads.withColumn("shard", F.lit(None).cast("int"))
    else:
        placed = loads.join(current.select("virtual_slot", "shard"), "virtual_slot", "left")
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot"))
    quota = F.sum("bytes").over(Window.partitionBy()) * (1 + tolerance) / shards
    placed = placed.withColumn("stays", F.coalesce(
        (F.col("shard") < shards) & (filled <= quota), F.lit(False)))

    slot = F.struct("bytes", "virtual_slot", "shard")
    state = placed.agg(
        F.sort_array(F.collect_list(F.when(~F.col("stays"), slot)), asc=False).alias("free"),
        F.collect_list(F.when(F.col("stays"), slot)).alias("kept"),
    )
    start = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: F.aggregate(
        F.filter("kept", lambda s: s.shard == shard), F.lit(0).cast("long"), lambda total, s: total + s.bytes))

    def place(acc: Column, s: Column) -> Column:
        target = F.array_position(acc.loads, F.array_min(acc.loads)).cast("int") - 1
        return F.struct(
            F.transform(acc.loads, lambda load, i: F.when(i == target, load + s.bytes).otherwise(load)).alias("loads"),
            F.concat(acc.picks, F.array(F.struct(s.virtual_slot.alias("virtual_slot"), target.alias("shard")))
                     ).alias("picks"))

    picks = F.aggregate(
        "free",
        F.struct(start.alias("loads"), F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("picks")),
        place, lambda acc: acc.picks)
    kept = F.transform("kept", lambda s: F.struct(s.virtual_slot.alias("virtual_slot"), s.shard.alias("shard")))
    return state.select(F.inline(F.concat(kept, picks)))


def save_slot_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Store one version of the map beside the earlier ones and read it back."""
    path = f"{folder.rstrip('/')}/version={version}"
    slot_map.write.parquet(path)
    return slot_map.sparkSession.read.schema(slot_map.schema).parquet(path)


def place_records(records: DataFrame, key: str, slot_map: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position``, the record's place in its
    shard, counted from 0 without gaps.

    Records are numbered inside their virtual slot and shifted by the records of
    the slots before it, so no task sees a whole shard. Records with a NULL key
    share one slot; repeated keys follow each other. Columns of ``records`` with
    the added names are replaced.
    """
    records = records.drop("virtual_slot", "shard", "position").withColumn("virtual_slot", virtual_slot(key, slots))
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(key)) - 1
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("rows")
    offsets = (records.groupBy("virtual_slot").agg(F.count("*").alias("rows")).join(slot_map, "virtual_slot")
               .select("virtual_slot", "shard", before.alias("first_position")))
    return (records.withColumn("position", inside.cast("long"))
            .join(F.broadcast(offsets), "virtual_slot")  # at most one row per virtual slot
            .withColumn("position", F.col("position") + F.col("first_position")).drop("first_position"))
