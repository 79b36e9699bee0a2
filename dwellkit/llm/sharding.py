"""Deal records out to shards through a map of virtual slots.

A record's key decides its virtual slot, one of ``SLOTS``. A map tells which
shard holds each slot. The map is made from the bytes that each slot holds, so
that shards come out nearly equal, and is kept in versions: when the data or
the number of shards change, the last version is edited and most slots stay
where they are. Only SQL functions are used.

A slot that holds much more than its share, because many records have one key,
is cut into parts that the map places one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import stored

SLOTS = 4096
#: A slot is cut into parts once it holds so many times the mean of all slots.
CUT_AT = 4


def with_slots(records: DataFrame, key: str, size: Column, slots: int = SLOTS) -> DataFrame:
    """``records`` with ``_size``, their ``_vslot`` and a ``_row`` number that
    is unique; written out, so that the numbers stay the same. Records without
    a key share a slot."""
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")
    return stored(records.select("*", size.cast("long").alias("_size"), slot.alias("_vslot"), F.monotonically_increasing_id().alias("_row")), "shard_records")


def slot_parts(records: DataFrame) -> DataFrame:
    """``_vslot, _parts``: how many parts each slot is cut into, 1 for most."""
    held = records.groupBy("_vslot").agg(F.sum("_size").alias("held"))
    mean = F.avg("held").over(Window.partitionBy(F.lit(0)))
    return held.select("_vslot", F.greatest(F.lit(1), F.ceil(F.col("held") / (mean * CUT_AT))).cast("int").alias("_parts"))


def cut_slots(records: DataFrame, parts: DataFrame) -> DataFrame:
    """``records`` with the ``_part`` of their slot. The table ``parts`` has a row
    for each slot, so ``SLOTS`` rows at most, and is broadcast."""
    part = F.pmod(F.xxhash64("_row"), F.col("_parts")).cast("int")
    return records.join(F.broadcast(parts), "_vslot").withColumn("_part", part).drop("_parts")


def deal_slots(held: DataFrame, shards: int, before: DataFrame | None = None, slack: float = 0.01) -> DataFrame:
    """The map ``_vslot, _part, shard`` for ``held`` (``_vslot, _part, bytes``).

    Slots stay in the shard that the map ``before`` names, the largest first, as
    long as the shard holds no more than its share and ``slack``. The others, and all
    slots if there is no map yet, go from the largest to the smallest to the
    shard that holds least. So another shard only takes slots in, and no slot
    moves between two old ones unless one of them holds too much.
    """
    known = held.withColumn("shard", F.lit(None).cast("int")) if before is None else held.join(before, ["_vslot", "_part"], "left")
    share = F.sum("bytes").over(Window.partitionBy(F.lit(0))) / shards * (1 + slack)
    order = Window.partitionBy("shard").orderBy(F.desc("bytes"), "_vslot", "_part")
    fits = F.col("shard").isNotNull() & (F.col("shard") < shards) & (F.sum("bytes").over(order.rowsBetween(Window.unboundedPreceding, 0)) <= F.col("share"))
    placed = known.withColumn("share", share).withColumn("stays", fits)

    # One row with all slots: their number is bounded, whatever the number of records.
    slot = F.struct(F.col("bytes"), F.col("_vslot"), F.col("_part"))
    loose = F.sort_array(F.collect_list(F.when(~F.col("stays"), slot)), asc=False)
    kept = F.collect_list(F.when(F.col("stays"), F.struct("shard", "bytes")))
    every = F.sequence(F.lit(0), F.lit(shards - 1))
    loads = F.transform(every, lambda s: F.aggregate(F.filter("kept", lambda k: k["shard"] == s), F.lit(0).cast("long"), lambda total, k: total + k["bytes"]))
    one = placed.agg(loose.alias("loose"), kept.alias("kept")).select("loose", loads.alias("loads"))

    def deal(state: Column, slot: Column) -> Column:
        least = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        grown = F.transform(state["loads"], lambda load, i: F.when(i == least, load + slot["bytes"]).otherwise(load))
        return F.struct(grown.alias("loads"), F.concat(state["to"], F.array(least)).alias("to"))

    start = F.struct(F.col("loads"), F.array().cast("array<int>").alias("to"))
    dealt = one.select(F.explode(F.arrays_zip("loose", F.aggregate("loose", start, deal)["to"].alias("to"))).alias("x"))
    dealt = dealt.select("x.loose._vslot", "x.loose._part", F.col("x.to").alias("shard"))
    return placed.where("stays").select("_vslot", "_part", "shard").unionByName(dealt)


def write_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Store a version of the map in ``folder`` and read it back."""
    slot_map.coalesce(1).write.parquet(f"{folder}/version={version}")
    return read_map(slot_map.sparkSession, folder, version)


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """A stored version of the map."""
    return spark.read.schema("_vslot int, _part int, shard int").parquet(f"{folder}/version={version}")


def held_by_slot(records: DataFrame) -> DataFrame:
    """``_vslot, _part, bytes, n``: what each part of a slot holds."""
    return records.groupBy("_vslot", "_part").agg(F.sum("_size").alias("bytes"), F.count(F.lit(1)).alias("n"))


def place(records: DataFrame, held: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``records`` with their ``shard`` and their ``slot``: their place in it,
    counted from 0 without gaps. Records are numbered within a part of a virtual
    slot, after all that the parts before it hold."""
    before = Window.partitionBy("shard").orderBy("_vslot", "_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.join(slot_map, ["_vslot", "_part"]).select("_vslot", "_part", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    nth = F.row_number().over(Window.partitionBy("_vslot", "_part").orderBy("_row")) - 1
    return records.withColumn("_nth", nth).join(F.broadcast(offsets), ["_vslot", "_part"]).withColumn("slot", F.col("_before") + F.col("_nth")).drop(
        "_before", "_nth", "_size", "_vslot", "_part", "_row")


def shard_documents(docs: DataFrame, shards: int, folder: str) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every document, with shards of
    nearly equal ``size``: the bytes of the text and one more.

    ``slot`` is the document's place in its shard. The slot map is stored as
    version 0 in ``folder``. A null text counts as empty. Repeated rows are all
    kept; a key that many rows share, null included, is spread over shards. An
    empty table gives no rows. Other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = with_slots(rows, "doc_id", F.col("size"))
    rows = cut_slots(rows, stored(slot_parts(rows), "slot_parts"))
    held = stored(held_by_slot(rows), "slot_bytes")
    return place(rows, held, write_map(deal_slots(held, shards), folder, 0))
