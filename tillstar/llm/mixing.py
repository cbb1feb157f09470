"""Mix sources to target weights by hash thresholds, without sorting documents.

A document's place in its source is the hash of its id, and of its text among
those that share an id. Sizes are summed by source and hash bucket; the bucket in
which a source's running total crosses its budget is refined until its documents
have a bucket each. Documents
below that threshold are taken. What then remains of the budget is smaller than
the next document, and later passes spend it in the same way on documents beyond
the threshold that still fit. Only histograms are shuffled, and the finished
plan has one row per source, so the documents themselves never move.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType

from tillstar.llm.scratch import Scratch

#: Bits of a document's place, how many of them its text gives, and how many one histogram of a large range resolves.
_SPAN, _TEXT_BITS, LEVEL_BITS = 62, 20, 12
#: A range with no more documents than this is resolved to single documents at once.
FEW_DOCS = 1 << LEVEL_BITS
#: A plan of at most this many sources is broadcast; a larger one is joined as usual.
BROADCAST_SOURCES = 20_000


@dataclass(frozen=True)
class MixRule:
    """How sources share the mix.

    ``weights`` repeat over the sources in code-point order, null last. The mix
    is ``share`` times the size of all documents. No source gives more than
    ``max_repeats`` times its own size.
    """
    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    share: float = 1.5
    max_repeats: int = 2


_IN_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


@F.arrow_udf(LongType())
def _count_words(texts: pa.Array) -> pa.Array:
    counts = [np.zeros(0, np.int64)]
    for at in range(0, len(texts), 256):
        some = texts.slice(at, 256).to_pylist()
        ends = np.cumsum([0, *(len(t) + 1 for t in some)])
        inside = _IN_WORD[np.frombuffer(b" ".join([b"", *some, b""]), np.uint8)]
        starts = np.flatnonzero(inside[1:] & ~inside[:-1])
        counts.append(np.diff(np.searchsorted(starts, ends)))
    return pa.array(np.concatenate(counts))


def word_count(text: Column) -> Column:
    """Number of words: runs without space, tab, line feed, vertical tab, form feed or return."""
    return _count_words(F.coalesce(text, F.lit("")).cast("binary"))


def source_targets(sizes: dict[str | None, int], rule: MixRule) -> dict[str | None, float]:
    """Size that each source gives to the mix.

    A source whose share exceeds its limit stops there, and the excess is
    shared among the others by weight until none is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: rule.weights[i % len(rule.weights)] for i, s in enumerate(order)}
    left, target, below = rule.share * sum(sizes.values()), {}, set(order)
    while below:
        unit = left / sum(weight[s] for s in below)
        full = {s for s in below if weight[s] * unit > rule.max_repeats * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in below}
        target |= {s: float(rule.max_repeats * sizes[s]) for s in full}
        left -= sum(target[s] for s in full)
        below -= full
    return target


def _key(source: Column) -> Column:
    return F.when(source.isNull(), F.lit("null")).otherwise(F.concat(F.lit("="), source.cast("string")))


def _place(id_col: Column, text: Column) -> Column:
    first = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), id_col), 64 - _SPAN + _TEXT_BITS)
    return F.shiftleft(first, _TEXT_BITS) + F.shiftrightunsigned(F.xxhash64(F.lit("mix"), text), 64 - _TEXT_BITS)


#: Ranges of places in question, and the finished plan.
_ASKED = pa.schema([("key", pa.string()), ("budget", pa.int64()), ("first", pa.int64()), ("end", pa.int64()),
                    ("spent", pa.int64()), ("bits", pa.int32())])
_RANGE = pa.struct([("first", pa.int64()), ("end", pa.int64()), ("most", pa.int64())])
_PLAN = pa.schema([("mix_key", pa.string()), ("source_size", pa.int64()), ("target", pa.float64()), ("whole", pa.int32()),
                   ("ranges", pa.list_(_RANGE))])


def _small_table(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    """A table from Arrow data; from Python rows, it would keep workers of its own on every executor."""
    return spark.createDataFrame(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema))


def _thresholds(table: DataFrame, state: dict[str, tuple[int, int, int]]) -> dict[str, tuple[int, int, int]]:
    """Per source the highest threshold whose documents fit the budget, their total size, and where to go on.

    ``state`` gives for every key (first place, budget, number of documents).
    Only documents no larger than the budget count.
    """
    def bits(docs: int, width: int) -> int:
        """Bits that a bucket spans within a range of ``width`` bits."""
        return 0 if docs <= FEW_DOCS else max(0, width - LEVEL_BITS)

    spark, done = table.sparkSession, {}
    # key, budget, first place, end of the range in question, spent so far, bits of a bucket
    open_ = [(k, budget, first, 1 << _SPAN, 0, bits(docs, _SPAN)) for k, (first, budget, docs) in state.items()]
    while open_:
        asked = _small_table(spark, open_, _ASKED)
        asked = F.broadcast(asked) if len(open_) <= BROADCAST_SOURCES else asked
        inside = (F.col("place") >= F.col("first")) & (F.col("place") < F.col("end")) & (F.col("size") <= F.col("budget"))
        hist = table.join(asked, "key").filter(inside) \
            .groupBy("key", "budget", "spent", F.call_function("shiftright", "place", "bits").alias("bucket")) \
            .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs"))
        upto = F.col("spent") + F.sum("size").over(Window.partitionBy("key").orderBy("bucket"))
        over = F.col("upto") > F.col("budget")
        found = {r["key"]: r for r in hist.withColumn("upto", upto).groupBy("key").agg(
            F.min(F.when(over, F.struct("bucket", "docs"))).alias("at"),
            F.max(F.when(~over, F.col("upto"))).alias("spent")).collect()}
        further = []
        for k, budget, first, end, spent, width in open_:
            r = found.get(k)
            spent = r["spent"] if r and r["spent"] is not None else spent
            if r is None or r["at"] is None:  # all of it fits
                done[k] = (end, spent, end)
                continue
            start = r["at"]["bucket"] << width
            # Documents that share one place and don't fit together are passed over.
            done[k] = (max(first, start), spent, max(first, start) if width else start + 1)
            if width and r["at"]["docs"] > 1:
                further.append((k, budget, max(first, start), start + (1 << width), spent, bits(r["at"]["docs"], width)))
        open_ = further
    return done


#: Names of the columns that a mix reads.
COLUMNS = {"id_col": "doc_id", "text_col": "text", "source_col": "source"}


def plan_mix(docs: DataFrame, rule: MixRule = MixRule(), near: float = 0.001, passes: int = 10,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per source: its size, its target, and which hashes are taken.

    ``whole`` is how often every document of the source is taken; a document is
    taken once more if one of ``ranges`` (first, end, most) holds its hash and
    its size is at most ``most``. Passes end for a source when what is left is
    below ``near`` times its target. The driver holds one row per source.
    """
    table = docs.select(_key(F.col(source_col)).alias("key"), F.col(source_col).cast("string").alias("source"),
                        word_count(F.col(text_col)).alias("size"), _place(F.col(id_col), F.col(text_col)).alias("place"))
    scratch = Scratch(docs.sparkSession, "source-mix")
    table = scratch.table(table)
    sources = table.groupBy("key", "source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs")).collect()
    targets = source_targets({r["source"]: r["size"] for r in sources}, rule)
    whole = {r["key"]: min(rule.max_repeats, int(targets[r["source"]] // r["size"])) if r["size"] else 0
             for r in sources}
    left = {r["key"]: round(targets[r["source"]]) - whole[r["key"]] * r["size"] for r in sources}
    goal = {r["key"]: targets[r["source"]] for r in sources}
    number = {r["key"]: r["docs"] for r in sources}
    first, ranges = dict.fromkeys(left, 0), {k: [] for k in left}
    for _ in range(passes):
        state = {k: (first[k], left[k], number[k]) for k in left if left[k] > near * goal[k] and first[k] < 1 << _SPAN}
        if not state:
            break
        for k, (end, spent, beyond) in _thresholds(table, state).items():
            ranges[k].append({"first": first[k], "end": end, "most": left[k]})
            first[k], left[k] = beyond, left[k] - spent
    scratch.drop()
    rows = [(r["key"], r["size"], float(targets[r["source"]]), whole[r["key"]], ranges[r["key"]]) for r in sources]
    plan = _small_table(table.sparkSession, rows, _PLAN)
    return F.broadcast(plan) if len(rows) <= BROADCAST_SOURCES else plan


def with_copies(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """``docs`` with struct column ``mix``: size, source_size, target, copies.

    ``copies`` is how often the mix takes the document. Reruns agree, however
    the rows are partitioned. Null text has size 0, null is a source of its
    own, rows that repeat an id and its text are taken together, and an empty
    table stays empty.
    """
    sized = docs.withColumns({"__size": word_count(docs[text_col]), "__place": _place(docs[id_col], docs[text_col]),
                              "__key": _key(docs[source_col])})
    plan = plan.select(F.struct("*").alias("__plan"))
    once = F.exists("__plan.ranges", lambda r: (F.col("__place") >= r["first"]) & (F.col("__place") < r["end"])
                    & (F.col("__size") <= r["most"]))
    mix = F.struct(F.col("__size").alias("size"), "__plan.source_size", "__plan.target",
                   (F.col("__plan.whole") + F.when(once, 1).otherwise(0)).alias("copies"))
    return sized.join(plan, F.col("__key") == F.col("__plan.mix_key")).select(*[sized[c] for c in docs.columns], mix.alias("mix"))


def mix_documents(docs: DataFrame, rule: MixRule = MixRule(), **columns: str) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns."""
    # Columns get plain numbers for names meanwhile, so none clashes with those of the mix.
    names = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    picked = {key: names[columns.get(key, default)] for key, default in COLUMNS.items()}
    plain = docs.toDF(*names.values())
    chosen = with_copies(plain, plan_mix(plain, rule, **picked), **picked)
    times = F.explode(F.array_repeat(F.lit(1), F.col("mix.copies"))).alias("mix")
    return chosen.select(*names.values(), times).drop("mix").toDF(*docs.columns)
