"""Token files: all ids of a corpus one after another, with a compact index.

A shard holds the ids of consecutive documents, then an index, then its length:

    ids | index | length of the index (8 bytes)

The index keeps the document boundaries and the document ids as Elias-Fano
sequences: the low bits of each value are stored plainly, the high bits in unary
in a bit vector with about two bits per value. ``select`` finds any value
through samples of the bit vector, so a reader needs no table of 64-bit offsets.

Shards are written through ``pyarrow.fs``, which reaches local and shared
folders, HDFS and object stores. A task that runs twice writes its shards under
new names, and only shards named in the manifest count.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillstar.llm.encoding import TextEncoder

MANIFEST = "path string, first_id bigint, docs bigint, tokens bigint"
_SAMPLE = 256
#: A shard's index is built in memory, so its documents are bounded too.
SHARD_DOCS = 1 << 20


@dataclass
class EliasFano:
    """A sequence of integers that never fall, from 0 on, in near-minimal space."""
    size: int
    low_bits: int
    low: bytes
    high: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        v = values.astype(np.uint64)
        n = len(v)
        bits = max(0, int(int(v[-1]) // n).bit_length() - 1) if n else 0
        high = np.zeros((int(v[-1]) >> bits) + n + 1 if n else 0, np.uint8)
        if n:
            high[(v >> np.uint64(bits)).astype(np.int64) + np.arange(n)] = 1
        shifts = np.arange(bits, dtype=np.uint64)
        low = ((v[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
        return cls(n, bits, np.packbits(low.ravel()).tobytes(), np.packbits(high).tobytes())

    def _ones(self) -> np.ndarray:
        """Ones before every block of ``_SAMPLE`` bits: the select structure."""
        if not hasattr(self, "_before"):
            per_byte = np.bitwise_count(np.frombuffer(self.high, np.uint8)).astype(np.int64)
            blocks = np.add.reduceat(per_byte, np.arange(0, len(per_byte), _SAMPLE // 8)) if len(per_byte) else per_byte
            self._before = np.concatenate([[0], np.cumsum(blocks)])
        return self._before

    def select(self, i: int) -> int:
        """The value at place ``i``."""
        before = self._ones()
        block = int(np.searchsorted(before, i, side="right")) - 1
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8, min(_SAMPLE // 8, len(self.high) - block * _SAMPLE // 8),
                                           block * _SAMPLE // 8))
        at = block * _SAMPLE + int(np.flatnonzero(bits)[i - before[block]])
        first, low = i * self.low_bits, 0
        if self.low_bits:
            a, b = first // 8, (first + self.low_bits + 7) // 8
            for k, bit in enumerate(np.unpackbits(np.frombuffer(self.low, np.uint8, b - a, a))[first % 8:][:self.low_bits]):
                low |= int(bit) << k
        return (at - i << self.low_bits) | low

    def decode(self, first: int = 0, count: int | None = None) -> np.ndarray:
        """``count`` values from place ``first`` on."""
        count = self.size - first if count is None else min(count, self.size - first)
        if count <= 0:
            return np.zeros(0, np.int64)
        before = self._ones()
        a = int(np.searchsorted(before, first, side="right")) - 1
        b = int(np.searchsorted(before, first + count, side="left"))
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8)[a * _SAMPLE // 8:b * _SAMPLE // 8])
        at = np.flatnonzero(bits)[first - before[a]:][:count] + a * _SAMPLE
        high = (at - np.arange(first, first + count)).astype(np.uint64) << np.uint64(self.low_bits)
        if not self.low_bits:
            return high.astype(np.int64)
        start = first * self.low_bits
        raw = np.unpackbits(np.frombuffer(self.low, np.uint8)[start // 8:(start + count * self.low_bits + 7) // 8])
        raw = raw[start % 8:][:count * self.low_bits].reshape(count, self.low_bits).astype(np.uint64)
        return (high | (raw << np.arange(self.low_bits, dtype=np.uint64)).sum(1, dtype=np.uint64)).astype(np.int64)


class ShardWriter:
    """Writes one shard: ids as they come, the index at the end."""

    def __init__(self, folder: str, dtype: np.dtype):
        self.files, root = pafs.FileSystem.from_uri(folder)
        self.files.create_dir(root, recursive=True)
        name = f"shard-{uuid.uuid4().hex}.tok"
        self.path, self.dtype = f"{folder.rstrip('/')}/{name}", dtype
        self.out = self.files.open_output_stream(f"{root.rstrip('/')}/{name}")
        self.doc_ids, self.ends, self.tokens = [], [], 0

    def add(self, doc_id: int, ids: bytes) -> None:
        self.out.write(ids)
        self.tokens += len(ids) // self.dtype.itemsize
        self.doc_ids.append(doc_id)
        self.ends.append(self.tokens)

    def close(self) -> tuple[str, int, int, int]:
        base = self.doc_ids[0]
        parts = [EliasFano.encode(np.array(v, dtype=object).astype(np.uint64)) for v in
                 (self.ends, [d - base for d in self.doc_ids])]
        head = json.dumps({"dtype": self.dtype.str, "tokens": self.tokens, "base": base, "parts": [
            [p.size, p.low_bits, len(p.low), len(p.high)] for p in parts]}).encode() + b"\n"
        index = head + b"".join(p.low + p.high for p in parts)
        self.out.write(index + len(index).to_bytes(8, "little"))
        self.out.close()
        return self.path, base, len(self.ends), self.tokens


class ShardReader:
    """Random access to the documents of one shard."""

    def __init__(self, path: str):
        files, name = pafs.FileSystem.from_uri(path)
        self.file = files.open_input_file(name)
        end = self.file.size()
        size = int.from_bytes(self.file.read_at(8, end - 8), "little")
        head, _, rest = self.file.read_at(size, end - 8 - size).partition(b"\n")
        about, parts, at = json.loads(head), [], 0
        for n, bits, low, high in about["parts"]:
            parts.append(EliasFano(n, bits, rest[at:at + low], rest[at + low:at + low + high]))
            at += low + high
        self.ends, self.ids = parts
        self.dtype, self.base, self.docs = np.dtype(about["dtype"]), about["base"], self.ends.size

    def document(self, i: int) -> np.ndarray:
        """Ids of the document at place ``i``."""
        start, end = self.ends.select(i - 1) if i else 0, self.ends.select(i)
        return np.frombuffer(self.file.read_at((end - start) * self.dtype.itemsize, start * self.dtype.itemsize), self.dtype)

    def __iter__(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Every document in order: its id, its start in the shard, its ids."""
        start, width = 0, self.dtype.itemsize
        for first in range(0, self.docs, 256):
            ends = self.ends.decode(first, 256).tolist()
            ids = np.frombuffer(self.file.read_at((ends[-1] - start) * width, start * width), self.dtype)
            base = start
            for doc_id, end in zip(self.ids.decode(first, 256).tolist(), ends):
                yield doc_id + self.base, start, ids[start - base:end - base]
                start = end


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      shard_tokens: int = 1 << 27, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all documents and write shards and a manifest below ``folder``.

    Documents are stored in ascending id order, each followed by ``end_id``.
    Null text counts as empty; rows that repeat an id are stored one after
    another; rows without an id can't be found again and raise an error. An
    empty table gives an empty manifest. ``folder`` must be shared storage.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, done = TextEncoder.shared(tokenizer_path), None, []
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                some = batch.slice(i, 512)
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist())):
                    shard = shard or ShardWriter(f"{folder}/shards", encoder.dtype)
                    shard.add(doc_id, ids + end)
                    if shard.tokens >= shard_tokens or len(shard.ends) >= SHARD_DOCS:
                        done.append(shard.close())
                        shard = None
        if shard:
            done.append(shard.close())
        for row in done:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], ["path", "first_id", "docs", "tokens"])

    doc_id = F.coalesce(F.col(id_col).cast("bigint"), F.raise_error(F.lit("a document has no id")).cast("bigint"))
    docs.select(doc_id.alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(write, MANIFEST).write.mode("overwrite").parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document: ``(doc_id, start, n_tokens, ids_crc32)``.

    ``start`` is the number of ids of all documents before it, ``ids_crc32`` the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n_tokens", "ids_crc32"]
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                for doc_id, start, ids in ShardReader(path):
                    rows.append((doc_id, base + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    # One row per shard of a hundred million ids, so the running total is short.
    shards = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    return placed.repartition(F.col("path")) \
        .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
