"""Shards of nearly equal bytes that keep equal texts together.

Equal texts form a group that is never split.  Groups stand in the order of a
text hash, so a shard is a range of hashes.  The smallest capacity for which
filling shards greedily needs no more of them than there are is found by
binary search, and the cuts are made within it.  The search sees sums over
hash ranges, and only ranges in which a cut falls are looked at more closely.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.llm.components import kept

FIRST_BITS = 12
MORE_BITS = 6


class Ranges:
    """Sizes of hash ranges in order; ``whole`` marks ranges of a single group."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        found = rows.groupBy(F.shiftright("key", 64 - FIRST_BITS).alias("prefix")).agg(*self._sums()).collect()
        self.bins = sorted((r.low, r.high, r.size, FIRST_BITS, r.prefix) for r in found)
        self._index()

    @staticmethod
    def _sums():
        return [F.min("key").alias("low"), F.max("key").alias("high"), F.sum("size").alias("size")]

    def _index(self) -> None:
        self.size = np.array([b[2] for b in self.bins], np.int64)
        self.whole = np.array([b[0] == b[1] for b in self.bins], bool)
        self.ends = np.cumsum(self.size)
        self.total = int(self.ends[-1]) if len(self.bins) else 0

    def refine(self, chosen: set[int]) -> None:
        """Replace the chosen ranges by the ranges of their next hash bits."""
        case, where = None, None
        for bits in sorted({self.bins[i][3] for i in chosen}):
            inside = F.shiftright("key", 64 - bits).isin([self.bins[i][4] for i in chosen if self.bins[i][3] == bits])
            finer = F.struct(F.lit(bits + MORE_BITS).alias("bits"), F.shiftright("key", 64 - bits - MORE_BITS).alias("prefix"))
            case = F.when(inside, finer) if case is None else case.when(inside, finer)
            where = inside if where is None else where | inside
        found = self.rows.where(where).groupBy(case.alias("bin")).agg(*self._sums()).collect()
        self.bins = sorted([b for i, b in enumerate(self.bins) if i not in chosen]
                           + [(r.low, r.high, r.size, r.bin.bits, r.bin.prefix) for r in found])
        self._index()

    def fill(self, capacity: int, shards: int, split: bool) -> tuple[bool, set[int]]:
        """Whether greedily filled shards hold everything, and the ranges in which
        they end.  With ``split``, a range of several groups may end anywhere."""
        start, touched = 0, set()
        for _ in range(shards):
            if start + capacity >= self.total:
                return True, touched
            i = int(np.searchsorted(self.ends, start + capacity, "right"))
            touched.add(i)
            before = int(self.ends[i] - self.size[i])
            end = start + capacity if split and not self.whole[i] else before
            if end <= start:
                return False, touched
            start = end
        return start >= self.total, touched

    def capacity(self, shards: int, split: bool) -> tuple[int, set[int]]:
        """The least capacity that ``fill`` accepts."""
        low, high = max(0, -(-self.total // shards) - 1), self.total
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self.fill(middle, shards, split)[0] else (middle, high)
        return high, self.fill(high, shards, split)[1]


def _cuts(ranges: Ranges, capacity: int, shards: int) -> list[int]:
    """First range of each later shard: ends within the capacity, as close to
    an equal share as the room needed by the remaining shards allows."""
    starts = np.concatenate([[0], ranges.ends])
    latest = [len(ranges.size)]  # from the right: where each shard may begin at the earliest
    for _ in range(shards - 1):
        latest.append(int(np.searchsorted(starts, starts[latest[-1]] - capacity, "left")))
    share = ranges.total / shards
    large = np.zeros(len(ranges.size), bool)
    while (more := ranges.whole & (ranges.size > share) & ~large).any():
        large |= more  # a group above the share has a shard to itself; the rest share the others
        share = (ranges.total - ranges.size[large].sum()) / max(1, shards - large.sum())
    begin, cuts = 0, []
    for left in range(shards - 1, 0, -1):
        ahead = large[begin:]
        aim = (ranges.size[begin:][~ahead].sum()) / max(1, left + 1 - ahead.sum())
        if not ahead.all():  # equal shares up to the next large group
            until = begin + int(ahead.argmax()) if ahead.any() else len(ranges.size)
            stretch = float(starts[until] - starts[begin])
            aim = stretch / max(1, round(stretch / max(1.0, aim))) if stretch else aim
        nearest = int(np.searchsorted(starts, starts[begin] + aim))
        if nearest > begin + 1 and starts[nearest] - starts[begin] - aim > starts[begin] + aim - starts[nearest - 1]:
            nearest -= 1
        most = int(np.searchsorted(starts, starts[begin] + capacity, "right")) - 1
        begin = min(max(nearest, latest[left], begin), most, len(ranges.size))
        cuts.append(begin)
    return cuts


def shard_by_bytes(documents: DataFrame, shards: int = 40, overhead: int = 16, rows_per_part: int = 10_000) -> DataFrame:
    """One row per input row: doc_id, size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 bytes plus ``overhead``; null texts count as
    empty.  The largest shard is as small as ranges of whole groups allow.
    Slots number a shard's rows from 0 without gaps.  With fewer groups than
    shards, some shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = kept(documents.select(
        "doc_id", (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")))
    ranges = Ranges(rows)
    capacity, cuts = 0, []
    while ranges.total:
        capacity, used = ranges.capacity(shards, split=False)
        least, touched = ranges.capacity(shards, split=True)
        cuts = _cuts(ranges, capacity, shards)
        near = {i for c in cuts for i in (c - 1, c) if 0 <= i < len(ranges.size) and ranges.size[i] * shards * 1000 > ranges.total}
        open_ranges = {i for i in (used | touched if least < capacity else set()) | near if not ranges.whole[i]}
        if not open_ranges:
            break
        ranges.refine(open_ranges)
    lows = [ranges.bins[c][0] for c in cuts if c < len(ranges.bins)]
    shard = F.lit(0)
    for low in lows:
        shard = shard + (F.col("key") >= F.lit(low)).cast("int")
    # Slots: rows are numbered within small parts, which are then put end to end.
    parts = -(-rows.count() // rows_per_part) or 1
    placed = rows.withColumns({"shard": shard, "part": F.pmod(F.xxhash64("doc_id"), F.lit(parts))})
    offsets = (placed.groupBy("shard", "part").count()
               .withColumn("before", F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count"))
               .drop("count"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key", "doc_id"))
    return (placed.withColumn("number", number).join(offsets, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("number") - 1).alias("slot")))
