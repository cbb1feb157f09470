"""Link documents whose word shingles overlap, by a grouped prefix join.

If two sets have a Jaccard similarity of t or more and both are sorted in one
common order, their first elements overlap: the first n - ceil(t n) + 1 of each
have at least one in common. Rare shingles come first, so few unrelated
documents meet.

1. Shingles that repeat within some part of the corpus are counted, and the most
   frequent of them, a fixed number that every task can hold, form the end of the
   order. Any order gives the same links; this one lets few documents meet.
2. Each document gets its set's size, a digest of the set and its prefix.
   Documents with the same size and prefix form one group, copies among them,
   and only groups meet in the lists of documents per prefix shingle.
3. Lists with a single set are dropped, the others expanded to their members,
   one for each different set.
4. In long lists every member is first compared with the one that shares most
   lists, a few times over. Members that are connected by then need no comparison, so a
   thousand near copies cost thousands of comparisons, not millions.
5. Members still apart from a large group are mostly not similar to any of it, which
   takes no comparison with all of it. What each member differs in from one pivot tells
   how far any two are apart: two that aren't both similar to the pivot are similar only
   if they share more than half of them. So members meet again in lists per rare difference. By the triangle inequality of the Jaccard distance, a
   member near the pivot has no links beyond some distance from it and is then done.
6. All pairs that share a list and are not connected yet are compared: the pair that
   shares most of its prefixes first for any two components, then every pair whose
   components are still apart. A pair takes part only where both sets are long enough
   from the shared shingle on.

Links are decided on the full sets in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window, functions as F

from tillstar.llm.memory import return_memory, small_batches
from tillstar.llm.scratch import Scratch
from tillstar.llm.shingles import shingles
from tillstar.operators.graph import connected_components

#: Shingles in the end part of the order, at most.
FREQUENT = 1 << 20
#: A shingle is counted in a run of this many if it occurs there often enough.
_RUN, _OFTEN = 1 << 20, 2
#: Members of longer lists are compared with one of them first, so many times at most.
_LONG, _STARS = 24, 6
#: Members as similar as this to a pivot, in percent, are done with all of its list; pivots are taken so many times.
_DONE, _PIVOTS = 60, 3
#: Documents to compare are found again by this many bits of a hash.
_BITS = 22


def _batches(rows: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in rows:
        for i in range(0, batch.num_rows, 1024):
            some = batch.slice(i, 1024)
            yield some, some.column(column).to_pylist()
    some = batch = None
    return_memory()


def _release(shared: Broadcast) -> None:
    """Free what was sent to all tasks, once the table made with it is written."""
    shared.destroy()
    return_memory()


def _frequent(texts: DataFrame, size: int, scratch: Scratch) -> np.ndarray:
    """The most frequent shingles and their counts, as two rows sorted by shingle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def often(run: list[np.ndarray]) -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(run), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found[n >= _OFTEN].view(np.int64)), pa.array(n[n >= _OFTEN])],
                                              ["shingle", "n"])
        run, held = [], 0
        for _, some in _batches(batches, 1):
            for found in shingles(some, size):
                run.append(found)
                held += len(found)
            if held >= _RUN:
                yield often(run)
                run, held = [], 0
        if held:
            yield often(run)

    counts = texts.mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = scratch.table(counts)
    # The least count that keeps their number within FREQUENT.
    least, held = _OFTEN, 0
    for row in counts.groupBy(F.least("n", F.lit(100_000)).alias("n")).count().orderBy(F.desc("n")).collect():
        held += row["count"]
        if held > FREQUENT:
            least = row["n"] + 1
            break
    top = counts.filter(F.col("n") >= least).toArrow()
    found, n = top.column(0).to_numpy().view(np.uint64), top.column(1).to_numpy().astype(np.uint64)
    order = np.argsort(found)
    return np.array([found[order], n[order]])


class _Order:
    """The common order of shingles: by hash, the frequent ones at the end by count."""

    def __init__(self, frequent: np.ndarray):
        self.shingle, self.count = frequent
        self.maybe = np.zeros(1 << 24, bool)
        self.maybe[(self.shingle >> np.uint64(40)).astype(np.int64)] = True

    def first(self, found: np.ndarray, n: int) -> np.ndarray:
        """The first ``n`` of sorted shingles."""
        late = self.maybe[(found >> np.uint64(40)).astype(np.int64)]
        if late.any():
            at = np.minimum(np.searchsorted(self.shingle, found[late]), len(self.shingle) - 1)
            sure = self.shingle[at] == found[late]
            late[late] = sure
            if late.any():
                rest = found[late]
                rest = rest[np.lexsort((rest, self.count[at[sure]]))]
                return np.concatenate([found[~late], rest])[:n]
        return found[:n]


def _needed(n: int, percent: int) -> int:
    return -(-n * percent // 100)


def similar_documents(docs: DataFrame, percent: int = 80, size: int = 5, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns ``(id, n_shingles, component_id)``, one row per input row: the size
    of the document's set of ``size``-word shingles and the smallest id that
    links reach, itself included. Null and empty texts have no shingles and no
    links. Rows that repeat an id are documents of their own, and a group without any
    id has a null ``component_id``. An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "ngram-join")
    with small_batches(docs.sparkSession):
        signed, sets = _linked(docs, percent, size, id_col, text_col, scratch)
    result = signed.join(sets.select("digest", F.col("first.doc").alias("component_id")), "digest", "left").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"))
    result = Scratch(docs.sparkSession, "ngram-join-result").table(result)
    scratch.drop()
    return result


def _key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Tells documents apart, also those that share an id or have none."""
    return F.xxhash64(docs[id_col].cast("bigint"), docs[text_col])


def _linked(docs: DataFrame, percent: int, size: int, id_col: str, text_col: str,
            scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Every document with the digest of its set, and for each set the first document of its group.

    The first has the smallest id; those without an id come last.
    """
    spark = docs.sparkSession
    texts = docs.select(_key(docs, id_col, text_col).alias("id"), F.coalesce(docs[text_col], F.lit("")).cast("binary").alias("text"),
                        docs[id_col].cast("bigint").alias("doc"))
    shared = spark.sparkContext.broadcast(_frequent(texts, size, scratch))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = _Order(shared.value)
        for batch, some in _batches(batches, 1):
            sets = [np.unique(s) for s in shingles(some, size)]
            firsts = [order.first(s, len(s) - _needed(len(s), percent) + 1 if len(s) else 0) for s in sets]
            digest = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            group = [hashlib.blake2b(f.tobytes() + len(s).to_bytes(8, "little"), digest_size=16).digest()
                     for f, s in zip(firsts, sets)]
            ends = np.cumsum([0, *map(len, firsts)]).astype(np.int32)
            values = pa.array(np.concatenate(firsts).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([len(s) for s in sets], pa.int64()), pa.array(digest, pa.binary()),
                 pa.array(group, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), values)],
                ["id", "doc", "n", "digest", "prefix_group", "prefix"])

    signed = scratch.table(texts.mapInArrow(
        sign, "id bigint, doc bigint, n bigint, digest binary, prefix_group binary, prefix array<bigint>"))
    _release(shared)
    shared = None
    full = signed.filter("n > 0")
    # One member per different set; its copies follow it in the end.
    first = F.min(F.struct(F.col("doc").isNull().alias("nameless"), "doc", "id")).alias("first")
    members = full.groupBy("digest", "prefix_group", "n").agg(F.min("id").alias("id"), first)
    groups = members.groupBy("prefix_group").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("members"))
    members = scratch.table(members.join(groups, "prefix_group").select("id", "n", "digest", "first", "leader", "members"))
    leaders = members.filter("id = leader").select("id", F.col("members").cast("int").alias("members"))
    by_shingle = full.select("id", "prefix").join(leaders, "id") \
        .select(F.col("id").alias("leader"), "members", F.posexplode("prefix").alias("pos", "shingle"))
    sets_here = F.sum("members").over(Window.partitionBy("shingle"))
    met = by_shingle.withColumn("sets", sets_here).filter("sets > 1").select("leader", "shingle", "sets", "pos")
    lists = scratch.table(met.join(members.select("leader", "id", "n"), "leader").select("shingle", "sets", "id", "n", "pos"))

    compare = _Comparison(texts, lists, full, percent, size, scratch)
    groups = _Groups(scratch)
    used, long = None, lists.filter(F.col("sets") > _LONG).withColumn("component", F.col("id"))
    for turn in range(_STARS):
        if not _many_apart(long):
            break
        hubs = scratch.table(_hubs(long, used))
        now = hubs.select("hub.id").distinct()
        used = now if used is None else used.unionByName(now)
        pairs = long.join(hubs, "shingle").filter(F.col("component") != F.col("hub.component")) \
            .select(F.col("id").alias("a"), F.col("hub.id").alias("b"), "n", F.col("hub.n").alias("m")).distinct()
        found, compared = compare.similar(compare.share_prefixes(pairs))
        if 20 * groups.link(found) < compared:  # what is left is mostly not similar
            break
        long = scratch.table(groups.label(lists.filter(F.col("sets") > _LONG)))
    long = lists.filter(F.col("sets") > _LONG)
    for turn in range(_PIVOTS):
        long = scratch.table(_mixed(groups.label(long.select(lists.columns))))
        if not _many_apart(long):
            break
        found, long = compare.by_pivot(long, scratch.table(_hubs(long, None)))
        groups.link(found)
    rest = long.select(lists.columns).unionByName(lists.filter(F.col("sets") <= _LONG))
    rest = scratch.table(_mixed(groups.label(rest)))
    pairs = scratch.table(groups.apart(compare.share_prefixes(compare.meet(rest))))
    best = pairs.groupBy(F.least("component", "other"), F.greatest("component", "other")) \
        .agg(F.max_by(F.struct("a", "b"), F.struct("shared", "a", "b")).alias("best")).select("best.*")
    best = scratch.table(best)
    groups.link(compare.similar(best)[0])
    groups.link(compare.similar(groups.apart(pairs).join(best, ["a", "b"], "left_anti"))[0])

    sets = groups.label(members).select("digest", "first", "component")
    firsts = sets.groupBy("component").agg(F.min("first").alias("first"))
    return signed, scratch.table(sets.drop("first").join(firsts, "component").select("digest", "first"))


class _Comparison:
    """Compares pairs (a, b) of documents with sets of n and m shingles.

    The full sets of all documents that share a list are written once.
    """

    def __init__(self, texts: DataFrame, lists: DataFrame, signed: DataFrame, percent: int, size: int, scratch: Scratch):
        self.signed, self.percent, self.scratch = signed, percent, scratch
        place = F.shiftrightunsigned(F.xxhash64("id"), 64 - _BITS)
        asked = lists.select(place.alias("place")).distinct().toArrow()
        wanted = np.zeros(1 << _BITS, bool)
        wanted[asked.column(0).to_numpy()] = True
        shared = texts.sparkSession.sparkContext.broadcast(np.packbits(wanted))

        def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted = np.unpackbits(shared.value).astype(bool)
            for batch in batches:
                batch = batch.filter(pa.array(wanted[batch.column(3).to_numpy()]))
                for some, texts in _batches(iter([batch]), 1):
                    sets = [np.unique(s) for s in shingles(texts, size)]
                    ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([some.column(0), pa.ListArray.from_arrays(
                        pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))], ["id", "shingles"])

        self.sets = scratch.table(texts.withColumn("place", place).mapInArrow(whole, "id bigint, shingles array<bigint>"))
        asked = wanted = None
        _release(shared)

    def similar_enough(self, common: Column, both: Column, percent: int | None = None) -> Column:
        """Whether so many common elements make sets of ``both`` elements in sum similar."""
        percent = self.percent if percent is None else percent
        return common * (100 + percent) >= both * percent

    def share_prefixes(self, pairs: DataFrame) -> DataFrame:
        """The pairs whose sizes and prefixes allow similar sets, and how much of the prefixes they share.

        Beyond their prefixes two sets share at most what the larger rest holds.
        """
        n, m = F.col("n"), F.col("m")
        sizes_fit = (n * 100 >= m * self.percent) & (m * 100 >= n * self.percent)
        left, right = (self.signed.select(F.col("id").alias(c), F.col("prefix").alias(f"{c}_prefix")) for c in "ab")
        rest = F.ceil(F.greatest(n, m) * self.percent / 100) - 1
        return pairs.filter(sizes_fit).join(left, "a").join(right, "b") \
            .withColumn("shared", F.size(F.array_intersect("a_prefix", "b_prefix"))) \
            .filter(self.similar_enough(F.col("shared") + rest, n + m)).select("a", "b", "shared")

    def meet(self, lists: DataFrame) -> DataFrame:
        """All pairs of different components that can be similar by the place of a shingle they share."""
        n, m = F.col("n"), F.col("m")
        other = lists.select("shingle", F.col("id").alias("b"), F.col("n").alias("m"), F.col("pos").alias("pos_b"),
                             F.col("component").alias("other"))
        return lists.withColumnRenamed("id", "a").join(other, "shingle").filter(
            (F.col("a") < F.col("b")) & (F.col("component") != F.col("other"))
            & self.similar_enough(F.least(n - F.col("pos"), m - F.col("pos_b")), n + m)).select("a", "b", "n", "m").distinct()

    def _with_sets(self, pairs: DataFrame) -> DataFrame:
        # Places are fewer than 2^20, so they can be sent everywhere; sets that nobody asks for stay where they are.
        place = F.shiftrightunsigned(F.xxhash64("id"), 44).alias("place")
        asked = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(place).distinct()
        sets = self.sets.select("*", place).join(F.broadcast(asked), "place", "left_semi")
        left, right = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
        return pairs.join(left, "a").join(right, "b")

    def similar(self, pairs: DataFrame) -> tuple[DataFrame, int]:
        """The pairs whose full sets are similar, and how many were compared."""
        pairs = self.scratch.table(pairs.select("a", "b"))
        common = F.size(F.array_intersect("a_set", "b_set"))
        enough = self.similar_enough(common, F.size("a_set") + F.size("b_set"))
        return self.scratch.table(self._with_sets(pairs).filter(enough).select("a", "b")), pairs.count()

    def by_pivot(self, lists: DataFrame, hubs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Links of all members near their list's pivot, and the lists without these members."""
        pivots = hubs.select("shingle", F.col("hub.id").alias("b"))
        lists = lists.join(pivots, "shingle")
        pairs = lists.select(F.col("id").alias("a"), "b", "component").distinct()
        beyond, lacked = F.array_except("a_set", "b_set"), F.array_except("b_set", "a_set")
        differing = self._with_sets(pairs).select(
            "a", "b", "component", F.size("a_set").alias("n"), F.size("b_set").alias("m"), F.concat(beyond, lacked).alias("differ")) \
            .withColumn("d", F.size("differ"))
        common, both = (F.col("n") + F.col("m") - F.col("d")) / 2, F.col("n") + F.col("m")
        near = self.scratch.table(
            differing.filter(self.similar_enough(common, both, _DONE - (100 - self.percent)))
            .withColumn("linked", self.similar_enough(common, both)).withColumn("done", self.similar_enough(common, both, _DONE)))

        # Of two documents one isn't similar to the pivot, so the other shares more than about half of its differences
        # with it, and one of those that fewest have is among them.
        each = near.select("a", "b", "component", "n", "m", "d", "linked", F.explode("differ").alias("shingle"))
        times = each.groupBy("b", "shingle").agg(F.count(F.lit(1)).alias("times")).filter("times > 1")
        of_one, spread = Window.partitionBy("a", "b"), 100 - self.percent
        met = each.join(times, ["b", "shingle"]).withColumn("r", F.count(F.lit(1)).over(of_one)) \
            .withColumn("rank", F.row_number().over(of_one.orderBy("times", "shingle")))
        met = self.scratch.table(met.select("a", "b", "component", "n", "m", "d", "r", "rank", "linked", "shingle"))
        rare = ((F.col("r") - F.col("rank") + 1) * 2 - F.col("d")) * (100 + self.percent) > (F.col("m") - F.col("n")) * spread
        other = met.filter("NOT linked").select("b", "shingle", *(F.col(c).alias(f"{c}2") for c in ("a", "component", "n", "d", "r")))
        apart = F.col("d") + F.col("d2") - F.least("r", "r2") * 2
        pairs = met.filter(rare).join(other, ["b", "shingle"]).filter(
            (F.col("component") != F.col("component2")) & (apart * (100 + self.percent) <= (F.col("n") + F.col("n2")) * spread))
        found, _ = self.similar(pairs.select(F.least("a", "a2").alias("a"), F.greatest("a", "a2").alias("b")).distinct())
        found = self.scratch.table(found.unionByName(near.filter("linked AND a != b").select("a", "b")))
        done = near.filter("done").select(F.col("a").alias("id"), "b")
        return found, self.scratch.table(lists.join(done, ["id", "b"], "left_anti").drop("b"))


class _Groups:
    """The components that the links found so far make, as a table of (id, component).

    New links are taken between components, not documents, so each step is as
    large as what it connects.
    """

    def __init__(self, scratch: Scratch):
        self.scratch, self.components = scratch, None

    def label(self, rows: DataFrame, id_col: str = "id", name: str = "component") -> DataFrame:
        """Adds each document's component; those without links are their own."""
        if self.components is None:
            return rows.withColumn(name, F.col(id_col))
        known = self.components.select(F.col("id").alias(id_col), F.col("component").alias(name))
        return rows.join(known, id_col, "left").withColumn(name, F.coalesce(name, id_col))

    def apart(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that no links connect, with the components of both."""
        pairs = self.label(pairs.select("a", "b", "shared"), "a")
        return self.label(pairs, "b", "other").filter("component != other")

    def link(self, found: DataFrame) -> int:
        """Add links (a, b) and return their number."""
        n = found.count()
        if not n:
            return n
        between = self.label(self.label(found, "a"), "b", "other").filter("component != other")
        joined = connected_components(between, "component", "other").withColumnRenamed("component", "joined")
        if self.components is None:
            merged = joined.select(F.col("node").alias("id"), F.col("joined").alias("component"))
        else:
            # A component's own id stands for it, and may have no row of its own yet.
            ids = self.components.unionByName(joined.select(F.col("node").alias("id"), F.col("node").alias("component"))) \
                .groupBy("id").agg(F.min("component").alias("component"))
            merged = ids.join(joined.withColumnRenamed("node", "component"), "component", "left") \
                .select("id", F.coalesce("joined", "component").alias("component"))
        self.components = self.scratch.table(merged)
        return n


def _hubs(lists: DataFrame, used: DataFrame | None) -> DataFrame:
    """For each list a document to compare its members with.

    A copy with few changes shares most lists, so it is the best one; used ones are
    left out. The lists of one group should agree on one, so each member takes the best
    of all its lists, and each list what most of its members take.
    """
    lists_of = lists.groupBy("id").agg(F.count(F.lit(1)).alias("lists"))
    lists_of = lists_of if used is None else lists_of.join(used, "id", "left_anti")
    own = lists.join(lists_of, "id").groupBy("shingle").agg(F.max(F.struct("lists", "id", "n", "component")).alias("hub"))
    taken = lists.select("id", "shingle").join(own, "shingle").groupBy("id").agg(F.max("hub").alias("hub"))
    return lists.select("id", "shingle").join(taken, "id").groupBy("shingle").agg(F.mode("hub", True).alias("hub"))


def _mixed(lists: DataFrame) -> DataFrame:
    """The lists whose members aren't all connected."""
    mixed = lists.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return lists.join(mixed.select("shingle"), "shingle", "left_semi")


def _many_apart(lists: DataFrame) -> bool:
    """Whether the lists hold many more pairs in different components than members."""
    parts = lists.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
    apart = parts.groupBy("shingle").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within")) \
        .agg(F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("n") - F.col("within")) / 2).alias("apart")).first()
    return bool(apart["n"]) and apart["apart"] > 4 * apart["n"]


def keep_one_of_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                        size: int = 5) -> DataFrame:
    """The documents without those similar to one with a smaller id, with all their columns.

    Of each group of linked documents the smallest id stays. Documents without an
    id come after all others, in the order of a hash. Unrelated documents that share an
    id all stay, and so do rows that repeat both id and text.
    """
    scratch = Scratch(docs.sparkSession, "ngram-join")
    with small_batches(docs.sparkSession):
        signed, sets = _linked(docs, percent, size, id_col, text_col, scratch)
    kept = sets.select(F.col("first.id").alias("__key")).distinct().unionByName(signed.filter("n = 0").select(F.col("id").alias("__key")))
    kept = Scratch(docs.sparkSession, "ngram-join-kept").table(kept)
    scratch.drop()
    return docs.join(kept, _key(docs, id_col, text_col) == kept["__key"], "left_semi")
