"""Language identification by prediction by partial matching (PPM).

For every language a tree of byte contexts, from none up to three bytes long, is
counted once on a bounded sample and then frozen. A byte that was seen after the
longest known context costs minus log2 of its share there; otherwise an escape
is paid and the next shorter context is asked, down to a uniform guess. The
escape probability is the number of different bytes seen after a context against
all that followed it (method C). A text gets the language whose model codes it
in the fewest bits.

With frozen statistics the cost of a byte depends on that byte and the three
before it only. So the costs of all languages are written out in one table, a
row for each known context, and a whole text is scored by two array look-ups a
byte. Costs are whole numbers of 1/1024 bit, so sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StringType

from tillstar.llm.memory import return_memory

#: Bytes in the longest context.
ORDER = 3
UNKNOWN = "und"
_PAD, _BIT = b" " * ORDER, 1024
#: Byte values with A-Z folded to a-z.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@dataclass
class LanguageModel:
    """Code lengths of bytes after known contexts, for all languages.

    ``symbol`` maps bytes to the symbols seen in training (0: any other),
    ``context`` maps three symbols to a row of ``costs``, and that row holds for
    every next symbol one code length per language.
    """
    languages: list[str]
    symbol: np.ndarray
    context: np.ndarray
    costs: np.ndarray

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """1/1024 bits that each language needs for each text."""
        out, width, at = np.zeros((len(texts), len(self.languages)), np.int64), self.costs.shape[1], 0
        flat = self.costs.reshape(-1, len(self.languages))
        while at < len(texts):
            first, size = at, 0
            while at < len(texts) and (size == 0 or size + len(texts[at]) < 1 << 17):
                size += len(texts[at]) + ORDER
                at += 1
            s = self.symbol[np.frombuffer(b"".join(_PAD + t for t in texts[first:at]), np.uint8)]
            rows = self.context[(s[:-3] * width + s[1:-2]) * width + s[2:-1]]
            cost = flat[rows * width + s[3:]]
            start = 0
            for k in range(first, at):
                out[k] = cost[start:start + len(texts[k])].sum(0, dtype=np.int64)
                start += len(texts[k]) + ORDER
        return out


def build_model(grams: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """Freeze the model from the counts of every language's four-byte strings.

    ``grams`` gives the strings as big-endian integers and how often each
    occurs. Counts of shorter strings are sums over their first bytes.
    """
    languages = sorted(grams)
    seen = np.unique(np.concatenate([g & 255 for g, _ in grams.values()] + [g >> 24 for g, _ in grams.values()]
                                    + [np.frombuffer(_PAD, np.uint8).astype(np.int64)]))
    width, symbol = len(seen) + 1, np.zeros(256, np.int32)
    symbol[seen] = np.arange(1, width)
    coded = {}
    for name, (g, n) in grams.items():
        s = [symbol[g >> shift & 255].astype(np.int64) for shift in (24, 16, 8, 0)]
        coded[name] = (((s[0] * width + s[1]) * width + s[2]) * width + s[3], n.astype(np.float64))
    symbol = symbol[_FOLD]
    # Known contexts of three, two, one and no symbols, each with its rows in the table.
    known = [np.unique(np.concatenate([c // width % width ** k for c, _ in coded.values()])) for k in range(ORDER + 1)]
    context = np.zeros(width ** ORDER, np.int32)
    every, base, bases = np.arange(width ** ORDER), 0, []
    for k, contexts in enumerate(known):
        row = np.full(width ** k, -1, np.int32)
        row[contexts] = np.arange(len(contexts)) + base
        found = row[every % width ** k]
        context = np.where(found >= 0, found, context)
        bases.append(base)
        base += len(contexts)
    costs = np.zeros((base, width, len(languages)), np.int32)
    for at, name in enumerate(languages):
        code, n = coded[name]
        shorter = np.full((1, width), 8.0)  # a guess among all bytes
        for k, contexts in enumerate(known):
            count = np.zeros((len(contexts), width))
            np.add.at(count, (np.searchsorted(contexts, code // width % width ** k), code % width), n)
            total, kinds = count.sum(1, keepdims=True), (count > 0).sum(1, keepdims=True)
            parent = shorter[np.searchsorted(known[k - 1], contexts % width ** (k - 1))] if k else shorter
            all_ = np.maximum(total + kinds, 1)
            escape = np.where(total > 0, np.log2(all_ / np.maximum(kinds, 1)), 0)
            shorter = np.where(count > 0, np.log2(all_ / np.maximum(count, 1)), parent + escape)
            costs[bases[k]:bases[k] + len(contexts), :, at] = np.rint(shorter * _BIT)
    return LanguageModel(languages, symbol, context, costs)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, text = batch.column(0), batch.column(1)
        for name in lang.unique().to_pylist():
            texts = text.filter(pa.compute.equal(lang, name)).to_pylist()
            b = _FOLD[np.frombuffer(b"".join(_PAD + t for t in texts), np.uint8)].astype(np.int64)
            grams, n = np.unique(b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams)), pa.array(grams), pa.array(n)],
                                             ["lang", "gram", "n"])


def train(docs: DataFrame, docs_per_language: int = 400, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> LanguageModel | None:
    """Count contexts on at most ``docs_per_language`` labelled documents per language.

    The documents with the smallest hashes of their ids are taken, as whole
    texts. Rows without a text or language are left out; without any other row
    there is no model.
    """
    rows = docs.filter(F.col(lang_col).isNotNull() & (F.octet_length(text_col) > 0)).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("binary").alias("text"),
        F.xxhash64(F.lit("train"), F.col(id_col)).alias("draw"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    last = rows.select("lang", "draw").withColumn("rank", rank).filter(F.col("rank") <= docs_per_language) \
        .groupBy("lang").agg(F.max("draw").alias("last")).collect()
    if not last:
        return None
    chosen = [(F.col("lang") == r["lang"]) & (F.col("draw") <= r["last"]) for r in last]
    sample = rows.filter(reduce(or_, chosen))
    counts = sample.select("lang", "text").mapInArrow(_gram_counts, "lang string, gram bigint, n bigint") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    grams = {}
    for name in counts.column("lang").unique().to_pylist():
        own = counts.filter(pa.compute.equal(counts.column("lang"), name))
        grams[name] = own.column("gram").to_numpy(), own.column("n").to_numpy()
    return build_model(grams)


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text: ``(id, lang_pred, score)``.

    ``score`` is the share of the best language when each language weighs 2 to
    the power of minus its code length. Texts that are null or hold no letter
    get ``und`` with score 0, as does every text if there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    text = F.when(letters, F.col(text_col)).cast("binary")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            asked = [i for i, t in enumerate(texts) if t and model]
            if asked:
                bits = model.code_lengths([texts[i] for i in asked]) / _BIT
                best = bits.argmin(1)
                share = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                for i, b, s in zip(asked, best.tolist(), share.tolist()):
                    names[i], scores[i] = model.languages[b], s
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                             [id_col, "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), text.alias("text")) \
        .mapInArrow(predict, f"`{id_col}` {kind}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel | None, text_col: str = "text",
                    lang_col: str = "lang") -> DataFrame:
    """The documents whose text has a letter, with the predicted language in ``lang_col``.

    Each row is decided on its own text, whatever its id. Without a model the
    languages stay as they are.
    """
    kept = docs.filter(F.col(text_col).rlike(r"\p{L}"))
    if model is None:
        return kept
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(StringType())
    def language(texts: pa.Array) -> pa.Array:
        model, names = shared.value, []
        for at in range(0, len(texts), 256):
            names += [model.languages[i] for i in model.code_lengths(texts.slice(at, 256).to_pylist()).argmin(1)]
        return_memory()
        return pa.array(names, pa.string())

    return kept.withColumn(lang_col, language(F.col(text_col).cast("binary")))
