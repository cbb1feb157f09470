"""Group spelling variants: words one edit apart, led by the far more frequent one.

1. Words are counted: within each task first, then over the whole corpus. Those
   frequent and long enough form the vocabulary.
2. The vocabulary is put into Bloom filters, one for each word length, in blocks of
   64 bits. Their size has a fixed bound; beyond it they only let more candidates pass.
3. Every word's possible edits are tried against the filters: a letter deleted, and
   a letter replaced by one later in the alphabet. An inserted letter is a deletion
   seen from the other word, so each pair is found from one side. Edits are tried as
   hashes that follow from the word's own, and only those that a filter knows
   are spelled out.
4. These are joined to the vocabulary, which removes what the filters let pass in error.
5. Each word's form is its most frequent neighbour, if that is frequent enough. Forms are
   followed to the last one by doubling: a step joins each chain to the rest of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tillstar.llm.scratch import Scratch

#: Filter bits for each letter of the vocabulary, and for all of it at most.
LETTER_BITS, MOST_BITS = 3, 1 << 29
#: Words of this length and longer share a filter.
_LONG = 64
#: Bytes of text cut into words at once, distinct words held by a task, and letters whose edits are tried at once.
_SLAB, _HELD, _TRIED = 1 << 22, 1 << 20, 1 << 14
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])
_BREAK = re.compile(rb"[^A-Za-z\x80-\xFF]")


def _slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    """Texts joined or cut to pieces of about one size; no piece ends within a word."""
    held, size = [], 0
    for batch in batches:
        for text in batch.column(0):
            text, at = text.as_py(), 0
            while len(text) - at > _SLAB:
                cut = _BREAK.search(text, at + _SLAB)
                end = cut.start() if cut else len(text)
                yield text[at:end]
                at = end
            held.append(text[at:] if at else text)
            size += len(held[-1])
            if size >= _SLAB:
                yield b" ".join(held)
                held, size = [], 0
    yield b" ".join(held)


def _words(text: bytes, min_length: int) -> pa.Array:
    """All runs of letters from A to Z and from À to ÿ, A-Z folded, that are long enough."""
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    lead = data == 0xC3  # in UTF-8 the characters from À to ÿ are this byte and another
    inside = _LETTER[data] | lead
    inside[1:] |= lead[:-1]
    ends = np.flatnonzero(inside[1:] != inside[:-1])
    offsets = np.concatenate([[0], np.cumsum(ends[1::2] - ends[::2])]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(_FOLD[data[inside]]))
    return words.filter(pc.greater_equal(pc.utf8_length(words), min_length))


def count_words(docs: DataFrame, min_length: int, text_col: str = "text") -> DataFrame:
    """``(word, n)`` for every word of at least ``min_length`` letters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed() -> list[pa.RecordBatch]:
            return pa.concat_tables(held).group_by("word", use_threads=False).aggregate([("n", "sum")]) \
                .select(["word", "n_sum"]).rename_columns(["word", "n"]).to_batches()
        held, rows = [], 0
        for slab in _slabs(batches):
            found = pc.value_counts(_words(slab, min_length))
            held.append(pa.table({"word": found.field(0), "n": found.field(1)}))
            rows += len(found)
            if rows > _HELD:
                yield from summed()
                held, rows = [], 0
        if held:
            yield from summed()

    return docs.filter(F.col(text_col).isNotNull()).select(F.col(text_col).cast("binary")) \
        .mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


class _Letters:
    """The letters of many words in a row, and hashes of the words and of their edits.

    A word's hash is the sum of its letters, each times a number for its place.
    """

    def __init__(self, words: list[str]):
        self.code = np.frombuffer("".join(words).encode("latin-1"), np.uint8).astype(np.uint64)
        self.length = np.array([len(w) for w in words], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.word = np.repeat(np.arange(len(words)), self.length)
        self.place = np.arange(len(self.code)) - self.start[self.word]
        self.factor = _mix(self.place.astype(np.uint64) + np.uint64(1))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.code * self.factor)])
        self.hash = self.sums[self.start + self.length] - self.sums[self.start]

    def without_each(self) -> tuple[np.ndarray, np.ndarray]:
        """Letters to delete, one of each run of equal ones, and the hashes of what is left."""
        moved = np.where(self.place > 0, self.code * _mix(self.place.astype(np.uint64)), np.uint64(0))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(moved)])
        at = np.flatnonzero((self.place == 0) | (self.code != np.roll(self.code, 1)))
        start, end = self.start[self.word[at]], (self.start + self.length)[self.word[at]]
        return at, self.sums[at] - self.sums[start] + sums[end] - sums[at + 1]


class _Filters:
    """Blocked Bloom filters in one array, one for each word length."""

    def __init__(self, letters: dict[int, int]):
        """``letters``: for each length below ``_LONG``, and for all from there on, the letters of its words."""
        scale = min(LETTER_BITS, MOST_BITS / max(1, sum(letters.values())))
        self.size = np.zeros(_LONG + 1, np.uint64)
        for length, n in letters.items():
            self.size[length] = int(n * scale) // 64 + 1
        self.first = np.cumsum(self.size) - self.size
        self.blocks = np.zeros(int(self.size.sum()), np.int64)

    def find(self, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block and the bits of each hash."""
        mixed, kind = _mix(hashes), np.minimum(lengths, _LONG)
        block = self.first[kind] + ((mixed >> np.uint64(32)) * self.size[kind] >> np.uint64(32))
        bits = np.zeros(len(mixed), np.uint64)
        for shift in range(0, 30, 6):
            bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
        return block.astype(np.int64), bits.view(np.int64)

    def know(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Which places hold hashes of words, and few others."""
        block, bits = self.find(hashes, lengths)
        return np.flatnonzero(self.blocks[block] & bits == bits)


def _near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, n, near)``: edits that may be words of the vocabulary, each pair from one side."""
    length = F.least(F.length("word"), F.lit(_LONG))
    letters = {r["length"]: r["letters"] for r in vocabulary.groupBy(length.alias("length")).agg(
        F.sum(F.length("word")).alias("letters")).collect()}
    used = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r["letter"]) for r in used if r["letter"]), np.uint64)
    filters = _Filters(letters)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = _Letters(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays(list(map(pa.array, filters.find(some.hash, some.length))), ["block", "bits"])

    filled = vocabulary.select("word").mapInArrow(fill, "block bigint, bits bigint") \
        .groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters.blocks[filled.column(0).to_numpy()] = filled.column(1).to_numpy()
    shared = vocabulary.sparkSession.sparkContext.broadcast(filters)

    def edits(words: list[str]) -> Iterator[tuple[int, str]]:
        known, some = shared.value, _Letters(words)
        at, hashes = some.without_each()
        shorter = some.length[some.word[at]] - 1
        ok = known.size[np.minimum(shorter, _LONG)] > 0
        at, hashes, shorter = at[ok], hashes[ok], shorter[ok]
        for hit in at[known.know(hashes, shorter)].tolist():
            i, k = some.word[hit], some.place[hit]
            yield i, words[i][:k] + words[i][k + 1:]
        for first in range(0, len(some.code), _TRIED):
            part = slice(first, first + _TRIED)
            letter, other = np.nonzero(alphabet > some.code[part, None])
            letter += first
            i = some.word[letter]
            hashes = some.hash[i] + (alphabet[other] - some.code[letter]) * some.factor[letter]
            for hit in known.know(hashes, some.length[i]).tolist():
                word, k = words[i[hit]], some.place[letter[hit]]
                yield i[hit], word[:k] + chr(alphabet[other[hit]]) + word[k + 1:]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2048):
                some = batch.slice(first, 2048)
                found = list(edits(some.column(0).to_pylist()))
                yield pa.RecordBatch.from_arrays([*some.take(pa.array([i for i, _ in found], pa.int64())).columns,
                                                  pa.array([near for _, near in found], pa.string())], ["word", "n", "near"])

    return vocabulary.select("word", "n").mapInArrow(probe, "word string, n bigint, near string")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5,
                      text_col: str = "text") -> DataFrame:
    """Every frequent word with the word that it is a likely variant of.

    Words are maximal runs of the letters A-Z, a-z and those from À to ÿ; only A-Z are
    folded. Those with at least ``min_length`` letters and ``min_count`` occurrences
    take part. Two of them are near if one inserted, deleted or replaced letter leads
    from one to the other. Returns ``(word, form, root, n, n_near, form_n)``: ``form`` is
    the near word with the most occurrences ``form_n``, ties to the first in
    code-point order, if it has at least ``ratio`` (above 1) times the word's ``n``, else null. ``root``
    is where the forms lead in the end, the word itself if it has none. Null texts hold
    no words, repeated rows count again, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "spelling")
    words = scratch.table(count_words(docs, min_length, text_col).filter(F.col("n") >= min_count))
    near = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = scratch.table(_near_words(words).join(near, "near").select("word", "n", "near", "near_n"))
    both = pairs.unionByName(pairs.toDF("near", "near_n", "word", "n"))
    best = F.min(F.struct(-F.col("near_n"), "near"))
    formed = scratch.table(both.groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.when(-F.col("best.col1") >= F.col("n") * ratio, F.struct(
            F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))).alias("to")))

    roots = scratch.table(formed.filter("to is not null").select("word", F.col("to.form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = scratch.table(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = moved.select("word", "root")
        if moved.filter("next is not null").isEmpty():
            break
    result = words.join(formed, "word", "left").join(roots, "word", "left").select(
        "word", "to.form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "to.form_n")
    result = Scratch(spark, "spelling-result").table(result)
    scratch.drop()
    return result
