"""Pack tokenised documents into training sequences of one length.

Documents are cut into pieces no longer than a sequence. Pieces are dealt to
groups by a hash, and each group is packed on its own by first-fit decreasing:
from the longest piece on, each goes to the first sequence with room. A
tournament tree over the free room of the sequences finds that sequence in a
logarithmic number of steps. A group of a few thousand pieces already wastes
very little, so nothing has to be known about the rest of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from tillstar.llm.encoding import TextEncoder, id_type
from tillstar.llm.memory import return_memory, slices

PIECES = "doc_id bigint, start bigint, doc_tokens bigint, ids binary"


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece. Equal lengths keep their order."""
    n = len(lengths)
    where, offset = np.zeros(n, np.int64), np.zeros(n, np.int64)
    order = np.argsort(-lengths, kind="stable")
    full = int((lengths >= capacity).sum())
    where[order[:full]] = np.arange(full)  # these fill a sequence each
    leaves = 1 << max(0, n - full - 1).bit_length()
    room = [capacity] * (2 * leaves)  # node i has the most room below 2i and 2i + 1
    for piece, length in zip(order[full:].tolist(), lengths[order[full:]].tolist()):
        node = 1
        while node < leaves:
            node *= 2
            node += room[node] < length
        where[piece], offset[piece] = full + node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return where, offset


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every document's ids, with ``end_id`` at their end, into pieces of at most ``capacity``.

    ``ids`` holds little-endian ids of the tokenizer's narrowest width.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sequences are built in the same workers, so the encoder leaves them room.
        encoder = TextEncoder.shared(tokenizer_path, memory_words=150_000)
        width, end = encoder.dtype.itemsize, np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for some in slices(batch, 1):
                rows = []
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist())):
                    ids += end
                    rows += [(doc_id, at // width, len(ids) // width, ids[at:at + capacity * width])
                             for at in range(0, len(ids), capacity * width)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "start", "doc_tokens", "ids"])
                del rows
                return_memory()

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048,
                   group_docs: int = 2000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` ids.

    Returns one row per piece: ``(doc_id, start, doc_tokens, sequence_id,
    offset, ids)``. ``start`` is the number of the document's ids before the
    piece, ``offset`` the place of the piece in its sequence, without gaps from
    0, and ``ids`` its ids as little-endian unsigned 32-bit integers. Null text
    counts as empty: such a document is its end id alone. Rows that repeat an id
    are packed as documents of their own. An empty table gives no rows.
    """
    narrow = id_type(Tokenizer.from_file(tokenizer_path))
    groups = max(1, -(-docs.count() // group_docs))
    pieces = token_pieces(docs, tokenizer_path, end_id, capacity, id_col, text_col)

    def place(table: pa.Table) -> pa.Table:
        ids = table.column("ids").to_pylist()
        lengths = np.array([len(i) // narrow.itemsize for i in ids], np.int64)
        where, offset = first_fit_decreasing(lengths, capacity)
        group = table.column("group")[0].as_py()
        wide = pa.array([np.frombuffer(i, narrow).astype("<u4").tobytes() for i in ids], pa.binary())
        del ids
        return_memory()
        return pa.table({"doc_id": table.column("doc_id"), "start": table.column("start"),
                         "doc_tokens": table.column("doc_tokens"), "sequence_id": pa.array(where + (group << 32)),
                         "offset": pa.array(offset), "ids": wide})

    return pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))) \
        .groupBy("group").applyInArrow(
            place, "doc_id bigint, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")
