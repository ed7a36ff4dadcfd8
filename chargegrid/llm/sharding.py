"""Cut a corpus into shards of nearly equal size.

Copies of one text must share a shard, so the atomic groups are the texts,
ordered by their hash.  The cuts minimise the size of the largest shard: a
binary search finds the least capacity for which greedy filling needs no
more shards than asked for, and the groups are cut there.

The search never lists all groups.  It starts from the totals of 4,096 hash
ranges.  A range that a cut would fall into is replaced by the totals of its
256 sub-ranges, until every cut lies between two groups.  So the driver holds
a few thousand totals whatever the corpus size, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.operators.materialize import materialize

_TOP, _STEP = 12, 8
#: Rows numbered together when slots are given out.
_LANE_BITS = 14


class Range(NamedTuple):
    """Texts whose hash, shifted right by ``shift`` bits, is ``value``."""

    value: int
    shift: int
    size: int
    atomic: bool

    @property
    def start(self) -> int:
        return self.value << self.shift


def text_hash(text: Column) -> Column:
    """The order of the groups; a null text counts as an empty one."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def text_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus one for its end mark."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _fill(ranges: Sequence[Range], capacity: int) -> tuple[int, list[int]]:
    """Shards that greedy filling needs, and the indexes of the ranges that
    it cuts through (ranges of several texts count as divisible)."""
    shards, room, cut = 1, capacity, []
    for i, r in enumerate(ranges):
        if r.size <= room:
            room -= r.size
        elif r.atomic:
            shards, room = shards + 1, capacity - r.size
        else:
            if room:
                cut.append(i)
            more = -(-(r.size - room) // capacity)
            if more > 1:
                cut.append(i)
            shards, room = shards + more, more * capacity - (r.size - room)
    return shards, sorted(set(cut))


def least_capacity(ranges: Sequence[Range], shards: int) -> int:
    """The smallest capacity for which greedy filling needs at most ``shards``."""
    total = sum(r.size for r in ranges)
    low = max([-(-total // shards), *(r.size for r in ranges if r.atomic), 1])
    high = max(low, total)
    while low < high:
        mid = (low + high) // 2
        if _fill(ranges, mid)[0] <= shards:
            high = mid
        else:
            low = mid + 1
    return low


def _cuts(ranges: Sequence[Range], shards: int, capacity: int) -> list[int]:
    """First hash of every shard but the first.  No shard exceeds
    ``capacity``; within that, shards stop at the mean of what is left, so
    that one huge text does not leave the last shards empty."""
    whole = [r._replace(atomic=True) for r in ranges]
    left, starts, at = sum(r.size for r in ranges), [], 0
    for k in range(shards, 1, -1):
        size, mean, i = 0, left / k, at
        while i < len(whole) and size + whole[i].size <= capacity:
            if size and size + whole[i].size / 2 > mean and _fill(whole[i:], capacity)[0] < k:
                break
            size += whole[i].size
            i += 1
        if i == len(whole):
            break
        starts.append(whole[i].start)
        left, at = left - size, i
    return starts


def shard_starts(sized: DataFrame, shards: int) -> list[int]:
    """Hashes at which shards 1, 2, ... begin.  ``sized`` has the columns
    ``hash`` and ``size`` of every row."""

    def totals(rows: DataFrame, shift: Column | int) -> list[Range]:
        found = (
            rows.select("hash", "size", F.lit(shift).alias("shift") if isinstance(shift, int) else shift.alias("shift"))
            .groupBy("shift", F.expr("shiftright(hash, shift)").alias("value"))
            .agg(F.sum("size").alias("size"), (F.min("hash") == F.max("hash")).alias("atomic"))
        )
        return [Range(r["value"], r["shift"], r["size"], r["atomic"]) for r in found.collect()]

    ranges = sorted(totals(sized, 64 - _TOP), key=lambda r: r.start)
    while True:
        capacity = least_capacity(ranges, shards)
        _, cut = _fill(ranges, capacity)
        if not cut:
            return _cuts(ranges, shards, capacity)
        shift, inside = F.lit(None).cast("int"), F.lit(False)
        for r in (ranges[i] for i in cut):
            here = F.expr(f"shiftright(hash, {r.shift})") == r.value
            shift, inside = F.when(here, F.lit(max(0, r.shift - _STEP))).otherwise(shift), inside | here
        finer = totals(sized.where(inside), shift)
        ranges = sorted([r for i, r in enumerate(ranges) if i not in set(cut)] + finer, key=lambda r: r.start)


def shard_of(hash_: Column, starts: Sequence[int]) -> Column:
    """Number of the shard that a text hash belongs to."""
    return sum((F.when(hash_ >= F.lit(s), 1).otherwise(0) for s in starts), F.lit(0)).cast("int")


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs`` with its ``shard`` (an existing column of that name is
    replaced).  A null text is treated as an empty one; repeated rows and
    equal texts share a shard; an empty table stays empty."""
    sized = docs.select(text_hash(F.col("text")).alias("hash"), text_size(F.col("text")).alias("size"))
    starts = shard_starts(materialize(sized), shards)
    return docs.withColumn("shard", shard_of(text_hash(F.col("text")), starts))


def shard_manifest(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document with its size, text checksum, shard and its slot
    there (0, 1, 2, ... without gaps).

    Rows are numbered in lanes of at most 16,384 rows, and each lane starts
    where the ones before it ended, so no task numbers a whole shard.
    """
    sized = materialize(
        docs.select(
            "doc_id",
            text_size(F.col("text")).alias("size"),
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
            text_hash(F.col("text")).alias("hash"),
            F.shiftright(F.monotonically_increasing_id(), _LANE_BITS).alias("lane"),
        )
    )
    placed = sized.withColumn("shard", shard_of(F.col("hash"), shard_starts(sized, shards)))
    before = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = placed.groupBy("lane", "shard").agg(F.count(F.lit(1)).alias("n"))
    lanes = lanes.select("lane", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("lane", "shard").orderBy("doc_id", "hash")
    return placed.join(lanes, ["lane", "shard"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.row_number().over(within) - 1).alias("slot")
    )
