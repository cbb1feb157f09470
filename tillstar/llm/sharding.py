"""Deal documents to shards of nearly one size, copies together.

Documents with equal texts form a group that stays in one shard. Groups are
placed by best-fit decreasing: from the largest on, each enters the shard whose
remaining room is the tightest that still holds it, found in a balanced tree.
This needs few shards of a fixed capacity; for a fixed number of shards the least
capacity that suffices is searched, which leaves hardly any room in any of them.

Only groups that matter for the balance are placed one by one. All others, each
below a thousandth of a shard, are first joined into a fixed number of parcels by
a hash, so the list to be placed has a bounded length whatever the table's size. A
group larger than a shard can't stay in one: it is cut into parts, which fill one
shard after another.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tillstar.llm.scratch import Scratch

#: Groups above a shard's size divided by this are placed on their own; as many parcels a shard hold the rest.
GRAIN = 1024
#: Parts that a group larger than a shard is cut into, for each shard that it fills.
_PARTS = 32
#: Added to each document's bytes, for its length or end mark.
_FRAME = 8


class _Rooms:
    """Pairs (room, shard) in order: a balanced tree of two levels whose leaves split when full."""

    _LEAF = 512

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = []
        self.last: list[tuple[int, int]] = []

    def add(self, pair: tuple[int, int]) -> None:
        if not self.leaves:
            self.leaves, self.last = [[pair]], [pair]
            return
        i = min(bisect_left(self.last, pair), len(self.last) - 1)
        leaf = self.leaves[i]
        insort(leaf, pair)
        if len(leaf) > self._LEAF:
            half = len(leaf) // 2
            self.leaves[i:i + 1] = [leaf[:half], leaf[half:]]
            self.last[i:i + 1] = [leaf[half - 1], leaf[-1]]
        else:
            self.last[i] = leaf[-1]

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the pair with the least room of at least ``size``."""
        i = bisect_left(self.last, (size, -1))
        if i == len(self.last):
            return None
        leaf = self.leaves[i]
        pair = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self.last[i] = leaf[-1]
        else:
            del self.leaves[i], self.last[i]
        return pair


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The shard of every item, numbered from 0 as shards are opened.

    An item larger than ``capacity`` gets a shard of its own.
    """
    where, rooms, opened = np.zeros(len(sizes), np.int64), _Rooms(), 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        found = rooms.take(size)
        if found is None:
            found, opened = (capacity, opened), opened + 1
        where[item] = found[1]
        rooms.add((found[0] - size, found[1]))
    return where


def fill_evenly(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every item, so that ``shards`` shards have nearly one size.

    Items larger than an even share get shards of their own, and the others share
    the rest. With few items, shards can stay empty.
    """
    order, left, alone = np.argsort(-sizes, kind="stable"), int(sizes.sum()), 0
    while alone < min(shards - 1, len(sizes)) and int(sizes[order[alone]]) * (shards - alone) > left:
        left -= int(sizes[order[alone]])
        alone += 1
    where = np.zeros(len(sizes), np.int64)
    where[order[:alone]] = np.arange(alone)
    rest = order[alone:]
    if len(rest):
        some, bins = sizes[rest], shards - alone
        low = max(-(-left // bins), int(some.max()))
        high = low + int(some.max())  # whatever is refused finds more than the mean free there
        best, step = None, max(1, low // 10_000)
        tried = low
        while best is None or high - low > step:
            found = best_fit_decreasing(some, tried)
            if found.max() < bins:
                best, high = found, tried
            else:
                low = tried + 1
            tried = (low + high) // 2
            if best is None and low >= high:
                high = tried = high + step
        where[rest] = best + alone
    return where


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal all documents to ``shards`` shards whose sizes in bytes are nearly equal.

    Returns one row per document: ``(id, size, text_crc32, shard, slot)``. ``size``
    is the text's length in UTF-8 and 8 bytes for its frame, ``slot`` the place in
    the shard, without gaps from 0. Documents with equal texts share a shard unless
    their group is larger than one. Null texts count as empty. Rows that repeat an
    id, or have none, are documents of their own. An empty table gives no rows.
    """
    spark, text = docs.sparkSession, F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    scratch = Scratch(spark, "sharding")
    rows = scratch.table(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + _FRAME).cast("bigint").alias("size"),
        F.crc32(text).alias("crc"), F.xxhash64(text).alias("text_group"), F.monotonically_increasing_id().alias("row")))

    groups = rows.groupBy("text_group").agg(F.sum("size").alias("bytes"))
    share = -(-(rows.agg(F.sum("size")).first()[0] or 0) // shards)
    # Fewer than GRAIN for each shard can be so large.
    large = groups.filter(F.col("bytes") * GRAIN > share).toArrow()
    held = large.column("bytes").to_numpy()
    parts = np.where(held > share, -(-held * _PARTS // max(share, 1)), 1)
    parcels = GRAIN * shards
    firsts = parcels + np.concatenate([[0], np.cumsum(parts)[:-1]]).astype(np.int64) if len(parts) else parts
    apart = spark.createDataFrame(pa.table({"text_group": large.column("text_group"), "first": pa.array(firsts, pa.int64()),
                                            "parts": pa.array(parts, pa.int64())}))
    item = F.coalesce(F.col("first") + F.pmod(F.xxhash64("row"), "parts"), F.pmod("text_group", F.lit(parcels)))
    rows = rows.join(F.broadcast(apart), "text_group", "left").select("id", "size", "crc", "row", item.alias("item"))

    items = rows.groupBy("item").agg(F.sum("size").alias("bytes")).toArrow().sort_by("item")
    shard = fill_evenly(items.column("bytes").to_numpy(), shards)
    placed = spark.createDataFrame(pa.table({"item": items.column("item"), "shard": pa.array(shard, pa.int32())}))
    rows = rows.join(F.broadcast(placed), "item").withColumn("part", F.shiftrightunsigned("row", 33))

    # Rows are numbered within each part of the table; the parts before it give the offset.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("part", "shard").agg(F.count(F.lit(1)).alias("n")) \
        .select("part", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy("part", "shard").orderBy("row"))
    result = rows.withColumn("number", number).join(offsets, ["part", "shard"]).select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("offset") + F.col("number") - 1).alias("slot"))
    result = Scratch(spark, "sharding-result").table(result)
    scratch.drop()
    return result
