"""Count the tokens of texts under a unigram tokenizer without building them.

The tokenizer splits a word into the vocabulary pieces with the largest total
score. An Aho-Corasick automaton reports every piece that ends at a character,
and dynamic programming keeps, for each place in the word, only the best score
and the number of pieces on that path. Ties go to the path whose last piece
starts first, as in the tokenizers library, and a character that no piece
starts with alone costs ten more than the worst piece. Words repeat, so their
counts are kept.
"""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SPACE = "▁"
#: A word with the spaces before it, but for the first.
_SPACED = re.compile(" ( *[^ ]*)")
_UNKNOWN_PENALTY = 10.0
_COUNTERS: dict[tuple[str, int], "PieceCounter"] = {}


def ranked_vocabulary(path: str) -> tuple[list[tuple[str, float]], bool]:
    """Pieces and scores of a SentencePiece file, and whether it has byte pieces.

    A unigram file gives its own scores. A file of merge ranks holds no
    probabilities. Its piece of rank r then scores -ln(r + 1), as frequencies
    fall with rank by Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2 as proto

    model = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    has_bytes = any(map(model.is_byte, range(model.vocab_size())))
    kind = proto.ModelProto.FromString(model.serialized_model_proto()).trainer_spec.model_type
    if kind == proto.TrainerSpec.UNIGRAM:
        return [(model.id_to_piece(i), model.get_score(i)) for i in plain], has_bytes
    ranks = {i: r for r, i in enumerate(sorted(plain, key=lambda i: (-model.get_score(i), i)))}
    return [(model.id_to_piece(i), -math.log(ranks[i] + 1)) for i in plain], has_bytes


class PieceCounter(defaultdict):
    """Number of pieces per word; words are counted when first asked for."""

    def __init__(self, pieces: list[tuple[str, float]], byte_pieces: bool):
        import ahocorasick

        super().__init__()
        self.byte_pieces = byte_pieces
        self.unknown = min(s for _, s in pieces) - _UNKNOWN_PENALTY
        self.single = {p for p, _ in pieces if len(p) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> int:
        count = self[word] = self.count(word)
        return count

    def count(self, word: str) -> int:
        """Number of pieces of the best split of a word with the space before it."""
        word = SPACE + word.replace(" ", SPACE)
        ends = defaultdict(list)
        for last, match in self.automaton.iter(word):
            ends[last].append(match)
        score, pieces, lost = [0.0], [0], [False]
        for last, char in enumerate(word):
            best, start, known = -math.inf, last, False
            options = ends.get(last, [])
            if char not in self.single:
                options = [*options, (1, self.unknown)]
            for length, value in sorted(options, reverse=True):
                total = value + score[last + 1 - length]
                if total > best:
                    best, start, known = total, last + 1 - length, length > 1 or char in self.single
            score.append(best)
            lost.append(not known)
            # An unknown run is one token, unless its bytes are pieces of their own.
            more = 1 if known else len(char.encode("utf-8", "replace")) if self.byte_pieces else int(not lost[start])
            pieces.append(pieces[start] + more)
        return pieces[-1]

    def total(self, text: str) -> int:
        """Tokens of a whole text: each run of spaces starts a word and belongs to it."""
        if "  " in text:
            return sum(map(self.__getitem__, _SPACED.findall(text if text[0] == " " else " " + text)))
        words = text.split(" ")
        if len(words) > 1 and not words[0]:
            del words[0]  # the text brings its own first space
        return sum(map(self.__getitem__, words)) if text else 0


def count_tokens(docs: DataFrame, vocabulary_path: str, memory_words: int = 500_000, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokens of every whole text: ``(id, n_tokens)``.

    Null and empty texts have none. Repeated rows give repeated results, and an
    empty table gives no rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (vocabulary_path, os.getpid())
        if key not in _COUNTERS:
            _COUNTERS[key] = PieceCounter(*ranked_vocabulary(vocabulary_path))
        counter = _COUNTERS[key]
        for batch in batches:
            if len(counter) > memory_words:
                counter.clear()
            totals = np.fromiter(map(counter.total, batch.column(1).to_pylist()), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals)], [id_col, "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .mapInArrow(count, f"`{id_col}` {kind}, n_tokens bigint")
