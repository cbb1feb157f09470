"""Rank documents for queries by their terms, as bundles pass from one term owner to the next.

Terms are dealt to a few owners by how many documents hold them, the rarest first.
Documents are dealt to blocks. For every query and block a bundle starts at the
first owner; there it meets the block's occurrences of that owner's terms, adds
their contributions to the scores that it carries for single documents, and moves on
to the next owner. Scores are whole numbers, so their order of addition is free.

A bundle knows how much the owners ahead can still add. Documents that can no
longer come among the block's best k are left behind, and frequent terms,
which come last, start no scores that can't get there. No block's best document is
lost this way, so the best k of all blocks together are exact.

Only terms that some query holds leave the texts. They are recognised by a table of
fixed size over their hashes, so neither the queries nor their terms are sent to
every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tillstar.llm.scratch import Scratch
from tillstar.llm.shingles import shingles

#: Documents in a block, and queries that meet them at once, on average.
BLOCK, QUERY_GROUP = 8192, 1024
#: A term's owner: the number of these shares of all documents that it reaches.
OWNERS = (0.002, 0.02, 0.1)
#: Hashes of terms are told apart by this many bits until exact counts are joined.
_BITS = 22
#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_TERMS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _term_counts(texts: list[bytes], wanted: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text its number of terms, and its wanted terms with their occurrences."""
    for found in shingles([t.translate(_TERMS) for t in texts], 1):
        some = found if wanted is None else found[wanted[(found >> np.uint64(64 - _BITS)).astype(np.int64)]]
        yield len(found), *np.unique(some, return_counts=True)


def _count_terms(table: DataFrame, wanted: np.ndarray | None) -> DataFrame:
    """``(row, id, n, terms array<struct<term, tf>>)`` of a table with ``row``, ``id`` and binary ``text``."""
    shared = table.sparkSession.sparkContext.broadcast(None if wanted is None else np.packbits(wanted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = None if shared.value is None else np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                some = batch.slice(i, 1024)
                n, terms, times = zip(*_term_counts(some.column(2).to_pylist(), flags))
                ends = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
                pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(terms).view(np.int64)),
                                                    pa.array(np.concatenate(times).astype(np.int64))], ["term", "tf"])
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), pa.array(n, pa.int64()),
                                                  pa.ListArray.from_arrays(ends, pairs)], ["row", "id", "n", "terms"])

    return table.mapInArrow(count, "row bigint, id bigint, n bigint, terms array<struct<term:bigint,tf:bigint>>")


def _slots(counts: DataFrame, value: F.Column, kind: type) -> np.ndarray:
    """A table over the first bits of the terms' hashes."""
    found = counts.groupBy(F.shiftrightunsigned("term", 64 - _BITS).alias("slot")).agg(value.alias("v")).toArrow()
    out = np.zeros(1 << _BITS, kind)
    out[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return out


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Ends and flat values of lists of structs or numbers."""
    rows = lists.combine_chunks()
    rows = pa.concat_arrays(rows.chunks) if isinstance(rows, pa.ChunkedArray) else rows
    flat = rows.flatten()
    values = flat.flatten() if pa.types.is_struct(flat.type) else [flat]
    return np.asarray(rows.offsets) - rows.offsets[0].as_py(), [v.to_numpy() for v in values]


def _visit(k: int, owner: int, last: bool):
    """The function by which bundles meet the occurrences of one owner's terms in a block."""
    def meet(bundles: pa.Table, held: pa.Table) -> pa.Table:
        if not bundles.num_rows:
            return bundles
        ends, (term, part) = _flat(held.column("terms")) if held.num_rows else (np.zeros(1, int), [np.zeros(0, np.int64)] * 2)
        score_ends, (rows, ids, scores) = _flat(bundles.column("scores"))
        places = np.unique(np.concatenate([held.column("row").to_numpy(), rows]))
        id_of = np.zeros(len(places), np.int64)
        here, at = np.searchsorted(places, held.column("row").to_numpy()), np.searchsorted(places, rows)
        id_of[here], id_of[at] = held.column("id").to_numpy(), ids
        order = np.argsort(term, kind="stable")
        term, part, doc = term[order], part[order], np.repeat(here, np.diff(ends))[order]
        term_ends, (owners, wanted, weight, most) = _flat(bundles.column("terms"))
        low, high = np.searchsorted(term, wanted), np.searchsorted(term, wanted, "right")
        mine, ahead = owners == owner, np.where(owners > owner, weight * most, 0)
        found = []
        for i in range(bundles.num_rows):
            total = np.zeros(len(places), np.int64)
            a, b = score_ends[i:i + 2]
            total[at[a:b]] = scores[a:b]
            a, b = term_ends[i:i + 2]
            for t in np.flatnonzero(mine[a:b]) + a:
                total[doc[low[t]:high[t]]] += weight[t] * part[low[t]:high[t]]
            alive = np.flatnonzero(total)
            if len(alive) > k:
                now = total[alive]
                alive = alive[now + ahead[a:b].sum() >= np.partition(now, len(now) - k)[len(now) - k]]
            if last:
                alive = alive[np.lexsort((id_of[alive], -total[alive]))[:k]]
            found.append((places[alive], id_of[alive], total[alive]))
        columns = [np.concatenate(c) for c in zip(*found)]
        scores = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(f[0]) for f in found)]), pa.int32()),
                                          pa.StructArray.from_arrays(list(map(pa.array, columns)), ["row", "id", "score"]))
        return bundles.set_column(bundles.schema.get_field_index("scores"), "scores", scores)
    return meet


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every query.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII, A-Z
    folded to a-z. With N documents that have terms, L terms in all of them, n in one
    of them, and a term that df documents hold and this one tf times, the term is worth
    ``w * ((1000000000 * tf) div (1000 * tf + 12 * m))`` each time the query names it,
    where ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and ``m = 75 + (25 * n * N) div L``.

    Returns ``(query id, rank, document id, score)``; equal scores are ranked by
    ascending id. Null texts have no terms. Documents without an id count in N, L and df
    but are not ranked; rows that repeat an id are ranked one by one, and each query row
    gets a ranking of its own. Without documents or queries there are no rows.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "lexical-search")

    def texts(table: DataFrame, name: str, text: str) -> DataFrame:
        return table.select(F.monotonically_increasing_id().alias("row"), F.col(name).cast("bigint").alias("id"),
                            F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))

    asked = scratch.table(_count_terms(texts(queries, query_id_col, query_text_col), None))
    terms = asked.select("row", F.inline("terms")).withColumnRenamed("tf", "times")
    wanted = _slots(terms, F.lit(True), bool)
    # Row numbers are given once, when the counts are written.
    counted = scratch.table(_count_terms(texts(docs, id_col, text_col), wanted))
    sums = counted.filter("n > 0").agg(F.count(F.lit(1)).alias("N"), F.coalesce(F.sum("n"), F.lit(1)).alias("L")).first()
    n_docs, n_terms = F.lit(sums["N"]), F.lit(sums["L"])

    found = scratch.table(counted.select(F.inline("terms")).groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.max("tf").alias("tf")))
    owner_of = _slots(found, sum((F.sum("df") > share * sums["N"]).cast("tinyint") for share in OWNERS), np.int8)
    owners = spark.sparkContext.broadcast(owner_of)

    def part(tf: F.Column, m: F.Column) -> F.Column:
        return F.call_function("div", tf * 1_000_000_000, tf * 1000 + m * 12)

    blocks, groups = -(-sums["N"] // BLOCK) or 1, -(-asked.count() // QUERY_GROUP) or 1
    m = F.lit(75) + F.call_function("div", F.col("n") * 25 * n_docs, n_terms)
    scored = counted.filter(F.col("id").isNotNull() & (F.size("terms") > 0)).select(
        "row", "id", F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"),
        F.transform("terms", lambda t: F.struct(t["term"].alias("term"), part(t["tf"], m).alias("part"))).alias("terms"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each document and owner of some of its terms."""
        table = owners.value
        for batch in batches:
            ends, (term, part) = _flat(pa.chunked_array([batch.column(3)]))
            mine, doc = table[term.view(np.uint64) >> np.uint64(64 - _BITS)], np.repeat(np.arange(batch.num_rows), np.diff(ends))
            for owner in range(len(OWNERS) + 1):
                some = mine == owner
                sizes = np.bincount(doc[some], minlength=batch.num_rows)
                pairs = pa.StructArray.from_arrays([pa.array(term[some]), pa.array(part[some])], ["term", "part"])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pairs)
                out = pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.full(batch.num_rows, owner, np.int32)), lists],
                                                 ["row", "id", "block", "owner", "terms"])
                yield out.filter(pa.array(sizes > 0))

    parts = "terms array<struct<term:bigint,part:bigint>>"
    held = scratch.table(scored.mapInArrow(split, f"row bigint, id bigint, block bigint, owner int, {parts}"))

    weight = F.floor(F.log((n_docs * 2 + 2) / (F.col("df") * 2 + 1)) * 1000)
    slots = spark.createDataFrame(pa.table({"slot": np.flatnonzero(owner_of), "owner": owner_of[owner_of > 0].astype(np.int32)}))
    known = found.withColumn("slot", F.shiftrightunsigned("term", 64 - _BITS)).join(slots, "slot", "left") \
        .select("term", F.coalesce("owner", F.lit(0)).alias("owner"), weight.alias("w"), part(F.col("tf"), F.lit(75)).alias("most"))
    items = terms.join(known, "term").groupBy("row").agg(F.collect_list(
        F.struct("owner", "term", (F.col("w") * F.col("times")).alias("weight"), "most")).alias("terms"))
    scores = "array<struct<row:bigint,id:bigint,score:bigint>>"
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
    items = scratch.table(items.select(F.col("row").alias("query"), F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"),
                                       "terms", F.array().cast(scores).alias("scores")))
    bundles = items.withColumn("block", every)
    shape = f"query bigint, group bigint, terms array<struct<owner:int,term:bigint,weight:bigint,most:bigint>>, scores {scores}, block bigint"
    group = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint")))
    for owner in range(len(OWNERS) + 1):
        here = held.filter(F.col("owner") == owner).select("row", "id", "terms", "block", group.alias("group"))
        bundles = bundles.groupBy("group", "block").cogroup(here.groupBy("group", "block")) \
            .applyInArrow(_visit(k, owner, owner == len(OWNERS)), shape)

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id", "row"))
    best = bundles.select("query", F.inline("scores")).withColumn("rank", rank).filter(F.col("rank") <= k)
    names = asked.select(F.col("row").alias("query"), F.col("id").alias(query_id_col))
    result = best.filter("score > 0").join(names, "query").select(query_id_col, "rank", F.col("id").alias(id_col), "score")
    result = Scratch(spark, "lexical-search-result").table(result)
    scratch.drop()
    return result
