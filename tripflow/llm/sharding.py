"""Shards of nearly equal size that keep equal texts together."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.frames import literal_rows, stored, with_running_total

PARTS_PER_GAP = 64


class Cuts:
    """Places where an ordered row of groups may be cut, as far as known.

    ``ends`` holds the running size at the end of some groups and ``keys``
    the order keys of those groups. ``groups[i]`` counts the groups between
    the cuts i - 1 and i; where it is over 1, more cuts lie between, and a
    lookup that falls there notes the gap in ``asked``.
    """

    def __init__(self, marks: list[tuple[int, int, int]]):
        self.ends = [0] + [end for end, _, _ in marks]
        self.keys = [None] + [key for _, key, _ in marks]
        self.groups = [0] + [n for _, _, n in marks]
        self.asked: set[int] = set()

    def before(self, size: int) -> int:
        """The last known cut at or below ``size``."""
        i = bisect_right(self.ends, size) - 1
        if i + 1 < len(self.ends) and self.groups[i + 1] > 1 and self.ends[i] < size:
            self.asked.add(i + 1)
        return i

    def after(self, size: int) -> int:
        """The first known cut at or above ``size``."""
        i = bisect_left(self.ends, size)
        if self.groups[i] > 1 and self.ends[i] > size:
            self.asked.add(i)
        return i


def fits(cuts: Cuts, capacity: int, shards: int) -> bool:
    """Whether filling shard after shard up to ``capacity`` places all groups."""
    at = 0
    for _ in range(shards):
        at = cuts.ends[cuts.before(at + capacity)]
    return at == cuts.ends[-1]


def smallest_capacity(cuts: Cuts, largest_group: int, shards: int) -> int:
    low = max(largest_group, -(-cuts.ends[-1] // shards))
    high = low + largest_group  # a shard short of room for one more group is over the mean
    while low < high:
        middle = (low + high) // 2
        if fits(cuts, middle, shards):
            high = middle
        else:
            low = middle + 1
    return low


def even_cuts(cuts: Cuts, capacity: int, shards: int) -> list[int]:
    """Cuts that leave each shard its equal share of the rest as nearly as
    groups allow, none over ``capacity``."""
    total = cuts.ends[-1]
    earliest = [total]  # where the last 0, 1, 2... shards can start
    for _ in range(shards - 1):
        earliest.append(cuts.ends[cuts.after(max(0, earliest[-1] - capacity))])
    chosen, at = [], 0
    for left in range(shards - 1, 0, -1):
        wanted = at + (total - at) // (left + 1)
        below, above = cuts.before(wanted), cuts.after(wanted)
        i = below if wanted - cuts.ends[below] <= cuts.ends[above] - wanted else above
        i = max(i, cuts.after(earliest[left]))
        i = min(i, cuts.before(at + capacity))
        chosen.append(i)
        at = cuts.ends[i]
    return chosen


def shard_bounds(groups: DataFrame, shards: int) -> list[int]:
    """Order keys after which to cut ``groups`` (key: a 64-bit hash, size)
    into ``shards`` contiguous runs whose largest is as small as possible.

    The capacity is found by binary search with a greedy check. The search
    runs on the driver over a bounded summary of the running sizes: first one
    cut for each of 4,096 slices of the keys, then finer cuts only where a
    lookup fell between two known ones, until all lookups were exact.
    """
    placed = stored(
        with_running_total(groups, F.col("size"), "key", "start").select(
            "key", "size", F.shiftright("key", 52).alias("slice"), (F.col("start") + F.col("size")).alias("end")
        ),
        "shard-groups",
    )
    mark = (F.max("end").alias("end"), F.max("key").alias("key"), F.count(F.lit(1)).alias("n"))
    summary = placed.groupBy("slice").agg(*mark, F.max("size").alias("largest")).orderBy("slice").collect()
    if not summary:
        return []
    slices = {row["end"]: row["slice"] for row in summary}
    marks = [(row["end"], row["key"], row["n"]) for row in summary]
    largest = max(row["largest"] for row in summary)
    while True:
        cuts = Cuts(marks)
        chosen = even_cuts(cuts, smallest_capacity(cuts, largest, shards), shards)
        if not cuts.asked:
            return [cuts.keys[i] for i in chosen if cuts.keys[i] is not None]
        # Neighbours, too: exact cuts move the later ones a little.
        wanted = {j for i in cuts.asked for j in range(max(1, i - 2), min(len(marks), i + 2) + 1) if cuts.groups[j] > 1}
        gaps = [(slices[cuts.ends[i]], cuts.ends[i - 1], cuts.ends[i]) for i in sorted(wanted)]
        asked = literal_rows(groups.sparkSession, gaps, ["slice", "low", "high"])
        part = F.ntile(PARTS_PER_GAP).over(Window.partitionBy("slice", "high").orderBy("end"))
        finer = (
            placed.join(F.broadcast(asked), "slice")
            .where((F.col("end") > F.col("low")) & (F.col("end") <= F.col("high")))
            .withColumn("part", part)
            .groupBy("slice", "high", "part")
            .agg(*mark)
            .collect()
        )
        slices |= {row["end"]: row["slice"] for row in finer}
        replaced = {high for _, _, high in gaps}
        marks = sorted([m for m in marks if m[0] not in replaced] + [(row["end"], row["key"], row["n"]) for row in finer])


def text_key() -> Column:
    """Order key of a text; a missing text counts as an empty one."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def text_size() -> Column:
    """Bytes a stored text takes: UTF-8 and an eight-byte length."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8


def shard_of(key: Column, bounds: list[int]) -> Column:
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound < key))


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """``documents`` with their column ``shard``, 0 to ``shards`` - 1.

    Documents are ordered by a hash of their text, equal texts form one group
    that no cut divides, and the largest shard is as small as that order
    allows. Shards stay empty where there are fewer distinct texts. A column
    ``shard`` that ``documents`` already has is replaced.
    """
    sizes = documents.select(text_key().alias("key"), text_size().alias("size"))
    bounds = shard_bounds(sizes.groupBy("key").agg(F.sum("size").alias("size")), shards)
    return documents.withColumn("shard", shard_of(text_key(), bounds))


def shard_slots(documents: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document: its shard as
    in ``shard_documents`` and its place there, gapless from 0, in an order
    shuffled by doc_id. Repeated rows each take a slot of their own."""
    slim = stored(
        documents.select(
            "doc_id",
            text_size().alias("size"),
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
            text_key().alias("key"),
        ),
        "shard-sizes",
    )
    bounds = shard_bounds(slim.groupBy("key").agg(F.sum("size").alias("size")), shards)
    dealt = slim.select(
        "doc_id", "size", "text_crc32", shard_of(F.col("key"), bounds).alias("shard"), F.xxhash64("doc_id", "text_crc32").alias("order")
    )
    return with_running_total(dealt, F.lit(1), "order", "slot", ("shard",)).drop("order")
