"""Sharding by fixed virtual slots.

Every row is hashed into one of a fixed number of slots, the bytes of each
slot are added up, and a small map says which shard holds which slot. Maps
are versions: a rebalance copies the newest map, moves as few slots as it can,
and stores the result as the next version, so most rows keep their shard.

Shards get nearly equal bytes. Defined results: a null text has no bytes and
the checksum 0; a row without ``doc_id`` is hashed by its checksum alone;
repeated rows share a slot; other columns are not read.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exposcope.llm.texts import utf8
from exposcope.session import new_work_dir

SLOTS = 8192
# Bytes that a row takes besides its text.
ROW_OVERHEAD = 16


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot`` per row."""
    data = utf8()
    rows = docs.select(
        "doc_id",
        (F.octet_length(data) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
    )
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOTS)).cast("int"))


def rebalance(slot_bytes: dict[int, int], slot_map: dict[int, int], shards: int) -> dict[int, int]:
    """The map with slots moved from the fullest shard to the emptiest until no move brings them closer.

    Slots of shards that no longer exist are placed first, largest first.
    """
    held: dict[int, set[int]] = {shard: set() for shard in range(shards)}
    for slot, shard in slot_map.items():
        if shard < shards:
            held[shard].add(slot)
    load = {shard: sum(slot_bytes.get(s, 0) for s in slots) for shard, slots in held.items()}
    homeless = [slot for slot, shard in slot_map.items() if shard >= shards]
    lightest = [(total, shard) for shard, total in load.items()]
    heapq.heapify(lightest)
    for slot in sorted(homeless, key=lambda s: (-slot_bytes.get(s, 0), s)):
        total, shard = heapq.heappop(lightest)
        held[shard].add(slot)
        load[shard] = total + slot_bytes.get(slot, 0)
        heapq.heappush(lightest, (load[shard], shard))
    while True:
        full = max(load, key=lambda s: (load[s], s))
        empty = min(load, key=lambda s: (load[s], s))
        gap = load[full] - load[empty]
        movable = [s for s in held[full] if 0 < slot_bytes.get(s, 0) < gap]
        if not movable:
            break
        slot = min(movable, key=lambda s: (abs(2 * slot_bytes[s] - gap), s))
        held[full].remove(slot)
        held[empty].add(slot)
        load[full] -= slot_bytes[slot]
        load[empty] += slot_bytes[slot]
    return {slot: shard for shard, slots in held.items() for slot in slots}


class SlotMaps:
    """The versions of one slot-to-shard map, each a folder of its own under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, version: int, slot_map: dict[int, int]) -> None:
        rows = self.spark.createDataFrame(sorted(slot_map.items()), "virtual_slot int, shard int")
        rows.coalesce(1).write.parquet(f"{self.path}/version-{version:06d}")

    def read(self, version: int) -> dict[int, int]:
        """At most SLOTS pairs."""
        return dict(map(tuple, self.spark.read.parquet(f"{self.path}/version-{version:06d}").collect()))


def shard_documents(docs: DataFrame, shards: int, maps: SlotMaps | None = None, version: int | None = None) -> DataFrame:
    """Put every row into a shard: ``doc_id, size, text_crc32, law, shard, slot, grown_shard, virtual_slot, map_version``.

    ``slot`` is the row's place within its shard, gapless from 0. With
    ``version``, that map is rebalanced for the present bytes and number of
    shards; without it a first, even map is. The edited map is stored as the
    next version in ``maps``.
    """
    spark = docs.sparkSession
    maps = maps or SlotMaps(spark, new_work_dir(spark, "slot-maps"))
    if version is None:
        version = 0
        maps.write(version, {slot: slot % shards for slot in range(SLOTS)})
    rows = sized(docs)
    totals = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    by_slot = {r.virtual_slot: (r.bytes, r.rows) for r in totals.collect()}  # at most SLOTS rows
    slot_map = rebalance({slot: total[0] for slot, total in by_slot.items()}, maps.read(version), shards)
    maps.write(version + 1, slot_map)

    placed, next_place = [], dict.fromkeys(range(shards), 0)
    for slot, shard in sorted(slot_map.items()):
        placed.append((slot, shard, next_place[shard]))
        next_place[shard] += by_slot.get(slot, (0, 0))[1]
    places = spark.createDataFrame(placed, "virtual_slot int, shard int, first_place long")
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    numbered = rows.withColumn("place", F.row_number().over(inside) - 1)
    return numbered.join(F.broadcast(places), "virtual_slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("first_place") + F.col("place")).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(version + 1).alias("map_version"),
    )
