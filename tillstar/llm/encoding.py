"""Exact token ids of whole texts, at the price of a dictionary lookup per word.

A byte-pair tokenizer cuts a text before white space that follows another
character, so the ids of a text are those of its words, each with the white
space before it, one after another. Words repeat, and their ids are kept.
Byte-level tokenizers also cut wherever letters end. For them a batch of texts
is cut and put together again as whole columns.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.memory import return_memory

_SPACE, _LETTER = r"\t-\r ", r"A-Za-zÀ-ÖØ-öø-ÿ"
#: A word with the white space before it. Only ASCII white space cuts, and a comma or full stop after a letter.
_WORDS = re.compile(rf"[{_SPACE}]*+[{_LETTER}]++(?![^,.{_SPACE}])|[{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++")
#: The same without white space, for tokenizers that drop it.
_BARE_WORDS = re.compile(rf"[{_LETTER}]++(?![^,.{_SPACE}])|[^{_SPACE}]++")
#: Other white space joins runs across words; texts that hold any are encoded in one go.
_OTHER_SPACE = re.compile("[%s]" % "".join(map(chr, (
    0x1C, 0x1D, 0x1E, 0x1F, 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200C), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))))
#: A space at most and letters: byte-level tokenizers never cut these before merging.
_PLAIN = re.compile(rf" ?[{_LETTER}]+")
_IS_SPACE, _IS_LETTER = (np.array([bool(re.match(f"[{c}]", chr(b))) and b < 128 for b in range(256)]) for c in (_SPACE, _LETTER))
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_ENCODERS: dict[tuple[str, int], "TextEncoder"] = {}


class _Merger:
    """Merges the bytes of plain words, many at a time.

    If a byte-level vocabulary numbers its pieces in the order of their merges,
    its ids are the ranks that tiktoken merges by, with the same result and in a
    fraction of the time.
    """

    def __init__(self, ranks: dict[bytes, int], dtype: np.dtype):
        import tiktoken

        # What the pattern leaves out, here the line ends between words, gets no ids.
        self.merge = tiktoken.Encoding("words", pat_str=_PLAIN.pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.dtype, self.sizes = dtype, np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(piece) for piece in ranks]

    @classmethod
    def of(cls, about: dict, dtype: np.dtype) -> "_Merger | None":
        """None where the tokenizer's file doesn't allow it."""
        model, cut = about["model"], about["pre_tokenizer"] or {}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model.get("merges", [])]
        ids = [model["vocab"][a + b] for a, b in merges]
        if about["normalizer"] or cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut.get("use_regex", True) \
                or model["end_of_word_suffix"] or ids != sorted(ids):
            return None
        # Byte-level files write printable bytes as themselves and the others as characters from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"] for t in about["added_tokens"]}
        return cls({bytes(byte_of[c] for c in piece): i for piece, i in model["vocab"].items() if piece not in special}, dtype)

    def __call__(self, words: pa.StringArray) -> pa.BinaryArray:
        """The ids of each word."""
        line = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), "\n")[0].as_py()
        ids = np.array(self.merge(line), self.dtype)
        word_ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), word_ends) + 1
        return _strings(pa.binary(), np.concatenate([[0], ends]) * self.dtype.itemsize, ids)


def _strings(kind: pa.DataType, ends: np.ndarray, data: np.ndarray) -> pa.Array:
    """The parts of ``data`` between ``ends``, which begin with 0, as a column."""
    return pa.Array.from_buffers(kind, len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def _cut(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Parts that a byte-level tokenizer encodes on their own, and the number of parts before each text and in all.

    It cuts before white space that follows another character, where letters
    end, and after a single line end or tab.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8, ends[-1])
    space, letter = _IS_SPACE[data], _IS_LETTER[data]
    other = ~letter & (data < 128)
    # Accented Latin letters take two bytes, of which 0xC3 is the first; two signs stand among them.
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1] | other[1:] & letter[:-1]
    cut[2:-1] |= ~space[2:] & space[1:-1] & (data[1:-1] != 32) & ~space[:-2]
    cut[ends] = True
    at = np.flatnonzero(cut)
    return _strings(pa.string(), at, data), np.searchsorted(at, ends)


def _word_ends(about: dict, tokenizer) -> np.ndarray | None:
    """Which ids end a word, or None unless the tokenizer ignores letter case and white space.

    Such a tokenizer gives plain words the same ids one by one as in a row, and each of
    them ends with a piece that is marked so.
    """
    steps = [s.get("type") for s in (about["normalizer"] or {}).get("normalizers", [])]
    cuts = (about["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    mark = about["model"].get("end_of_word_suffix")
    if not mark or "Lowercase" not in steps or cuts[0].get("behavior") != "Removed" or not cuts[0].get("invert"):
        return None
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for piece, i in about["model"]["vocab"].items() if piece.endswith(mark)]] = True
    return ends


def id_type(tokenizer) -> np.dtype:
    """The narrowest little-endian type that holds the tokenizer's ids."""
    return np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")


class TextEncoder:
    """Encodes texts to little-endian ids with the tokenizer file at ``path``.

    Ids take two bytes if the vocabulary allows it, else four (``dtype``).
    """

    def __init__(self, path: str, memory_words: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = id_type(self.tokenizer)
        with open(path, encoding="utf-8") as file:
            about = json.load(file)
        self.memory_words, self.known, self.merge = memory_words, {}, _Merger.of(about, self.dtype)
        self.word_ends = _word_ends(about, self.tokenizer)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = [s.lower() for s in special]
        #: Texts with a match can't be cut into words.
        self.whole = "|".join([_OTHER_SPACE.pattern, *map(re.escape, special)])
        del about
        return_memory()

    @classmethod
    def shared(cls, path: str, memory_words: int = 500_000) -> "TextEncoder":
        """One encoder per worker process, so that tasks profit from earlier ones."""
        key = (path, os.getpid())
        if key not in _ENCODERS:
            _ENCODERS[key] = cls(path)
        _ENCODERS[key].memory_words = memory_words
        return _ENCODERS[key]

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in found]

    def _learn(self, words: list[str]) -> None:
        if self.word_ends is not None:
            plain = [w for w in words if _PLAIN.fullmatch(w)]
            for i in range(0, len(plain), 500):
                some = plain[i:i + 500]
                ids = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, self.dtype)
                cuts = (np.flatnonzero(self.word_ends[ids]) + 1).tolist()
                self.known.update((w, ids[a:b].tobytes()) for w, a, b in zip(some, [0, *cuts], cuts, strict=False))
            words = [w for w in words if w not in self.known]
        self.known.update(zip(words, self._encode(words)))
        # None: only the whole text tells.
        self.known.update(dict.fromkeys(w for w in words if _OTHER_SPACE.search(w)))

    def _words(self, text: str) -> list[str]:
        if self.word_ends is None:
            return _WORDS.findall(text)
        folded = text.encode().translate(_FOLD).decode()
        # Special tokens are told apart by letter case.
        return _BARE_WORDS.findall(text if any(s in folded for s in self.special) else folded)

    def _encode_column(self, texts: list[str]) -> Iterator[bytes]:
        """The same as ``encode`` for byte-level tokenizers: each different word of all texts is looked at once."""
        column = pa.array(texts, pa.string())
        words, ends = _cut(column)
        words = words.dictionary_encode()
        plain = pc.match_substring_regex(words.dictionary, rf"^(?:{_PLAIN.pattern})\z")
        rest = words.dictionary.filter(pc.invert(plain)).to_pylist()
        if len(self.known) > self.memory_words:
            self.known.clear()
        if new := [w for w in rest if w not in self.known]:
            self.known.update(zip(new, self._encode(new)))
        ids = pa.concat_arrays([self.merge(words.dictionary.filter(plain)), pa.array([self.known[w] for w in rest], pa.binary())])
        place = np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"))
        found = ids.take(pa.array(place[words.indices.to_numpy()]))
        ends = np.frombuffer(found.buffers()[1], np.int32, len(found) + 1)[ends].tolist()
        data = memoryview(found.buffers()[2] or b"")
        whole = pc.match_substring_regex(column, self.whole).to_pylist()
        for text, alone, start, end in zip(texts, whole, ends, ends[1:]):
            yield self._encode([text])[0] if alone else bytes(data[start:end])

    def encode(self, texts: list[str], batch: int = 256) -> Iterator[bytes]:
        """The ids of each text, as bytes."""
        if self.merge:
            for i in range(0, len(texts), 4 * batch):
                yield from self._encode_column(texts[i:i + 4 * batch])
            return
        for i in range(0, len(texts), batch):
            some = texts[i:i + batch]
            words, known = [self._words(t) for t in some], self.known
            if len(known) > self.memory_words:
                known.clear()
            new = list({w for parts in words for w in parts if w not in known})
            self._learn(new)
            look = known.__getitem__
            for text, parts in zip(some, words):
                try:
                    yield b"".join(map(look, parts))
                except TypeError:
                    yield self._encode([text])[0]
