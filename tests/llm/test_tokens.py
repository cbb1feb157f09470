"""Encoding, packing, token files and token counts against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from sentencepiece import SentencePieceProcessor, SentencePieceTrainer
from tokenizers import Tokenizer, models, pre_tokenizers

from tillstar.llm.encoding import TextEncoder
from tillstar.llm.memory import slices
from tillstar.llm.packing import first_fit_decreasing, pack_documents
from tillstar.llm.token_counts import PieceCounter, count_tokens, ranked_vocabulary
from tillstar.llm.token_files import EliasFano, read_token_files, write_token_files

ODD_TEXTS = ["", " ", "a  b", "a   b \n c\n\n\nd  ", "  x", " \n x", "a  \n b<|endoftext|> c  <|endoftext|>  d", "x\x1c \n y",
             "ΑΣ ΑΣ. a's 'S it's\t\tt", "é é ́x", "\r\n\r\nfoo", "a \x0b\x0c b", "a\u00a0 \n b", "don't,can't.", "w" * 50_000, "😀😀 ,.;",
             "<|ENDOFTEXT|> The THE the", "İstanbul Å Å ÀÉ straße", "<|EndOfText|>x<|endoftext|>", "Plain Words plain WORDS"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_gives_the_tokenizers_ids(sample, tokenizer_dir, name):
    texts = ODD_TEXTS + [r.text or "" for r in sample("odd").select("text").limit(200).collect()]
    encoder = TextEncoder(os.path.join(tokenizer_dir, name), memory_words=3000)
    got = [np.frombuffer(i, encoder.dtype).tolist() for i in encoder.encode(texts, batch=7)]
    assert got == [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_cut_texts_give_the_tokenizers_ids(tokenizer_dir):
    # Made-up texts of characters that meet where a tokenizer may cut.
    parts = ["a", "É", "é", "ß", "×", "÷", "ª", "Ā", "ʰ", "中", "\u0301", "😀", " ", "  ", "\n", "\t", " \n", "\r\n", "\x00", "\x1c", "\u00a0",
             "'", "'s", "'re", ",", ".", "-", "12", "the", "Was", "<|endoftext|>", "<|", "|>"]
    choose = random.Random(5)
    texts = ["".join(choose.choices(parts, k=choose.randint(0, 12))) for _ in range(20_000)]
    encoder = TextEncoder(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    got = [np.frombuffer(i, encoder.dtype).tolist() for i in encoder.encode(texts)]
    assert got == [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_different_plain_words_take_no_memory(tokenizer_dir):
    encoder = TextEncoder(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    letters = "abcdefghij"
    text = " ".join(a + b + c + "é" + d for a in letters for b in letters for c in letters for d in letters)
    ids = list(encoder.encode([text, text]))
    assert not [w for w in encoder.known if w.strip().isalpha()]
    assert np.frombuffer(ids[1], encoder.dtype).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_long_texts_are_taken_a_few_at_a_time():
    texts = ["a" * 30, None, "é" * 20, "", "b" * 101, "c", "d" * 99, "e"]
    batch = pa.record_batch({"doc_id": range(8), "text": texts})
    parts = [part.column(1).to_pylist() for part in slices(batch, 1, size=100)]
    assert parts == [texts[:4], texts[4:5], texts[5:7], texts[7:]]
    assert [part.num_rows for part in slices(batch.slice(4, 3), 1, size=100)] == [1, 2]
    assert not list(slices(batch.slice(0, 0), 1))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=60))
def test_first_fit_decreasing(lengths):
    where, offset = first_fit_decreasing(np.array(lengths, np.int64), 40)
    room, want = [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        bin_ = next((b for b, r in enumerate(room) if r >= lengths[i]), len(room))
        room += [40] * (bin_ == len(room))
        want[i] = (bin_, 40 - room[bin_])
        room[bin_] -= lengths[i]
    assert {i: (w, o) for i, (w, o) in enumerate(zip(where.tolist(), offset.tolist()))} == want


def test_packed_pieces_hold_every_id_once(sample, tokenizer_dir):
    docs, path = sample("odd"), os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    pieces = pack_documents(docs, path, end_id=1, group_docs=300).collect()
    tokenizer, back, sequences = Tokenizer.from_file(path), defaultdict(dict), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        back[p.doc_id][p.start] = ids.tolist()
        sequences[p.sequence_id].append((p.offset, len(ids)))
    for r in docs.select("doc_id", "text").collect():
        ids = [i for _, part in sorted(back[r.doc_id].items()) for i in part]
        assert ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 2048
    total = sum(n for parts in sequences.values() for _, n in parts)
    assert total > 0.97 * 2048 * len(sequences)


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(0, 1 << 45) | st.integers(0, 3), max_size=700), st.data())
def test_elias_fano(values, data):
    values = sorted(values)
    coded = EliasFano.encode(np.array(values, np.int64))
    assert coded.decode().tolist() == values
    if values:
        i = data.draw(st.integers(0, len(values) - 1))
        assert coded.select(i) == values[i]
        assert coded.decode(i, 9).tolist() == values[i:i + 9]


def test_boundaries_take_little_room():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 4000, 100_000))
    coded = EliasFano.encode(ends)
    assert 8 * (len(coded.low) + len(coded.high)) < 14 * len(ends)


@pytest.mark.parametrize("shard_tokens", [5000, 1 << 27])
def test_token_files_round_trip(spark, sample, tokenizer_dir, scratch, shard_tokens):
    docs, path = sample("odd").filter("doc_id < 400"), os.path.join(tokenizer_dir, "word_bpe_49k.json")
    write_token_files(docs, scratch, path, end_id=2, shard_tokens=shard_tokens)
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for r in sorted(docs.select("doc_id", "text").collect(), key=lambda r: r.doc_id):
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        want.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, scratch).collect())) == want


def test_empty_tables(spark, make_docs, tokenizer_dir, scratch):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    assert pack_documents(make_docs(), path, 1).count() == 0
    write_token_files(make_docs(), scratch, path, 1)
    assert read_token_files(spark, scratch).count() == 0


@pytest.mark.parametrize("byte_pieces", [True, False])
def test_counts_match_a_unigram_tokenizer(sample, tokenizer_dir, byte_pieces):
    pieces, has_bytes = ranked_vocabulary(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    assert has_bytes
    extra = [(f"<0x{b:02X}>", -100.0) for b in range(256)] if byte_pieces else []
    vocabulary = [("<unk>", -50.0), *pieces]
    model = models.Unigram([*vocabulary, *extra], 0, byte_pieces)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=False)
    counter = PieceCounter([*vocabulary, *extra], byte_pieces)
    texts = [t.replace("<|endoftext|>", "") for t in ODD_TEXTS] + ["ሀሁ x", " ሀ", "if a:\n        b  c", "    a", "a   ", "  "] + [
        r.text or "" for r in sample("odd").select("text").limit(150).collect()]
    assert [counter.total(t) for t in texts] == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]


def test_ties_go_to_the_longest_last_piece():
    pieces = [("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -2.0), ("▁ab", -3.0)]
    tokenizer = Tokenizer(models.Unigram([("<unk>", -9.0), *pieces], 0, False))
    counter = PieceCounter(pieces, False)
    for word in ("ab", "aab", "abab", "ba", "bab"):
        assert counter[word] == len(tokenizer.encode("▁" + word).ids)


def test_count_query_rows(make_docs, tokenizer_dir):
    got = count_tokens(make_docs((1, None), (2, ""), (2, ""), (3, "a")), os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    assert sorted(map(tuple, got.collect())) == [(1, 0), (2, 0), (2, 0), (3, 1)]


def test_unigram_files_keep_their_scores(scratch):
    # Made-up training text.
    path = os.path.join(scratch, "own")
    SentencePieceTrainer.train(sentence_iterator=iter(["the cat sat on the mat", "a dog ate the hat"] * 20), model_prefix=path,
                               model_type="unigram", vocab_size=30, hard_vocab_limit=False, minloglevel=2)
    model = SentencePieceProcessor(model_file=f"{path}.model")
    pieces, _ = ranked_vocabulary(f"{path}.model")
    assert pieces and all(score == model.get_score(model.piece_to_id(piece)) for piece, score in pieces)
