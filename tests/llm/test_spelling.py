"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tillstar.llm import spelling
from tillstar.llm.spelling import spelling_variants


def near_words(word, words, letters):
    """Words that one deleted, inserted or replaced letter makes of ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return [e for e in edits - {word} if e in words]


def brute_force(texts, ratio=5):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    letters, out, form = set("".join(words)), [], {}
    near = {w: near_words(w, words, letters) for w in words}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * n else None
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), form[w] and words[form[w]]))
    return sorted(out)


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_sample(sample, name):
    docs = sample(name)
    assert rows(spelling_variants(docs)) == brute_force([r.text for r in docs.select("text").collect()])


@pytest.mark.parametrize("bits", [3, 0.01])
def test_chains_ties_and_full_filters(make_docs, monkeypatch, bits):
    """Made-up misspellings, with filters that know nearly everything in the second case."""
    monkeypatch.setattr(spelling, "LETTER_BITS", bits)
    monkeypatch.setattr(spelling, "_SLAB", 300)
    draw, texts = random.Random(4), []
    for word, n in (("letters", 900), ("leters", 170), ("letrs", 90), ("lleters", 30), ("lletera", 5), ("Éclairs", 40), ("éclairs", 8),
                    ("Éclaixs", 40), ("Éclaiss", 7), ("aaaaaaa", 30), ("aaaaaa", 6), ("été×÷ÿ", 6), ("été×÷þ", 31), ("rarest", 4)):
        texts += [word] * n
    texts += ["x" * 600 + "y"] * 6 + ["x" * 601] * 35 + ["x" * 64] * 5 + ["x" * 63] * 25
    draw.shuffle(texts)
    docs = [(i, draw.choice([" ", "1", ", ", "€", "\n"]).join(texts[i::40])) for i in range(40)] + [(None, None), (1, ""), (1, "ab " * 9)]
    assert rows(spelling_variants(make_docs(*docs))) == brute_force([t for _, t in docs])


def test_no_words(make_docs):
    assert rows(spelling_variants(make_docs((1, None), (2, "few words here")))) == []
    assert rows(spelling_variants(make_docs((1, "a")).limit(0))) == []
