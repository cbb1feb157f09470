"""Find licence notices by comparing passages with licence templates.

Passages are the lines of a document, its paragraphs of several lines, the whole
text, and every run of as many words as a template has, wherever it starts. A
passage and a template are normalised to lower-case words, and their similarity
is the Dice coefficient of their word bigrams: twice the number they share over
the number both have. A passage can only reach a threshold t if the sizes of both
differ by a factor of at most (2 - t) / t, so templates of other sizes are never
looked at.

A passage that reaches the threshold lacks few of the template's bigrams. So it
has at least one of the template's rarest, if one more of them is taken than it
may lack, and texts without any of those need no comparison.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tillstar.llm.license_texts import HEADERS, full_texts

#: Short notices by which texts name their licence, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "This work is licensed under the Apache License, version 2.0."],
    "MIT": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license."],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.",
                     "Use of this source code is governed by a BSD-style license."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": ["This work is subject to the terms of the Mozilla Public License, version 2.0."],
    "CC0-1.0": ["Released into the public domain under CC0 1.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."],
}
_WORD = re.compile(r"[^\W_]+")


def known_templates() -> list[tuple[str, str]]:
    """(licence, text) of every short notice, file header and full licence text."""
    short = [(name, text) for kind in (NOTICES, HEADERS) for name, texts in kind.items() for text in texts]
    return short + sorted(full_texts().items())


def words(text: str) -> list[str]:
    """The words of a text in lower case, without punctuation."""
    return list(map(str.lower, _WORD.findall(text)))


def bigrams(of: list[str]) -> Counter:
    """Word bigrams, with a mark before the first and after the last word."""
    return Counter(zip(["", *of], [*of, ""])) if of else Counter()


class TemplateIndex:
    """Templates in the order of their sizes (a text of n words has n + 1 bigrams)."""

    def __init__(self, templates: list[tuple[str, str]], threshold: float):
        found = [(len(w) + 1, name, bigrams(w)) for name, text in templates if (w := words(text))]
        self.templates = sorted(found, key=lambda t: t[:2])
        self.sizes, self.threshold = [t[0] for t in self.templates], threshold
        self.ratio = (2 - threshold) / threshold
        self.known = {b for t in self.templates for b in t[2]}
        self._number_bigrams()

    def _number_bigrams(self) -> None:
        """Number the templates' words and bigrams, and choose each template's rarest bigrams."""
        common = Counter()
        for *_, own in self.templates:
            for (word, _), n in own.items():
                common[word] += n
        self.word = {w: i for i, w in enumerate(sorted(common.keys() - {""}), 1)}
        inner = [{b: n for b, n in own.items() if all(b)} for *_, own in self.templates]
        self.pairs = np.unique(np.array([self._pair(*b) for own in inner for b in own] + [-1], np.int64))
        # How often each template has each bigram, and which are its rarest; the last row is for any other bigram.
        self.counts = np.zeros((len(self.templates), len(self.pairs) + 1), np.int32)
        self.rare = np.zeros((len(self.pairs) + 1, len(self.templates)), bool)
        self.ends, self.always = [], np.zeros(len(self.templates), bool)
        for at, ((size, _, own), inside) in enumerate(zip(self.templates, inner)):
            self.ends.append((self.word[next(b for a, b in own if not a)], self.word[next(a for a, b in own if not b)]))
            # A passage may lack all but ``least`` bigrams; two of them mark the ends and aren't looked for.
            least = math.ceil(size * self.threshold / (2 - self.threshold) - 1e-9)
            self.always[at], wanted = least <= 2, size - least + 1
            for b in sorted(inside, key=lambda b: (min(common[b[0]], common[b[1]]), common[b[0]] + common[b[1]], b)):
                number = np.searchsorted(self.pairs, self._pair(*b))
                self.counts[at, number] = inside[b]
                self.rare[number, at] = wanted > 0
                wanted -= inside[b]
        self.any_rare = self.rare.any(1)

    def _pair(self, a: str, b: str) -> int:
        return self.word[a] * (len(self.word) + 1) + self.word[b]

    def look_up(self, text: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of a text's words and bigrams, where it has rare bigrams, and the templates it may hold."""
        ids = np.fromiter(map(self.word.get, text, repeat(0)), np.int64, len(text))
        pair = ids[:-1] * (len(self.word) + 1) + ids[1:]
        number = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        number[(self.pairs[number] != pair) | (ids[:-1] == 0) | (ids[1:] == 0)] = len(self.pairs)
        places = np.flatnonzero(self.any_rare[number])
        return ids, number, places, np.flatnonzero(self.rare[np.unique(number[places])].any(0) | self.always)

    def windows(self, ids: np.ndarray, number: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of the template's number of words reach the threshold, and their similarities.

        Of neighbouring runs only those are given that no neighbour surpasses.
        """
        size, n = self.templates[at][0], self.templates[at][0] - 1
        none = np.zeros(0, np.int64), np.zeros(0)
        if not 0 < n <= len(ids):
            return none
        most = self.counts[at][number]
        place = np.flatnonzero(most)
        if len(place) + 2 < size * self.threshold - 1e-9:
            return none
        # A bigram counts in a run unless the run has it as often as the template before that place.
        order = np.argsort(number[place], kind="stable")
        same, place = number[place][order], place[order]
        before = np.arange(len(place)) - most[place]
        full, before = before >= 0, np.maximum(before, 0)
        full &= same[before] == same
        low = np.maximum(np.where(full, place[before] + 1, 0), place - n + 2)
        low, high = np.maximum(low, 0), np.minimum(place, len(ids) - n)
        low, high = low[low <= high], high[low <= high]
        shared = np.cumsum(np.bincount(low, minlength=len(ids) + 2) - np.bincount(high + 1, minlength=len(ids) + 2))
        first, last = self.ends[at]
        shared = shared[:len(ids) - n + 1] + (ids[:len(ids) - n + 1] == first) + (ids[n - 1:] == last)
        around = np.concatenate([[-1], shared, [-1]])
        starts = np.flatnonzero((shared / size >= self.threshold) & (shared > around[:-2]) & (shared >= around[2:]))
        return starts, shared[starts] / size

    def near(self, n_words: int) -> list[tuple[int, str, Counter]]:
        """Templates whose size lets a passage of so many words reach the threshold."""
        size = n_words + 1
        return self.templates[bisect_left(self.sizes, size / self.ratio - 1e-9):
                              bisect_right(self.sizes, size * self.ratio + 1e-9)]

    def best(self, passage: list[str], near: list[tuple[int, str, Counter]]) -> tuple[float, str] | None:
        """The most similar template, if it reaches the threshold; ties go to the first name."""
        own = bigrams(passage)
        if self.known.isdisjoint(own):
            return None
        similarity, name = min(((2 * (own & t).total() / (len(passage) + 1 + n), name) for n, name, t in near),
                               key=lambda s: (-s[0], s[1]))
        return (similarity, name) if similarity >= self.threshold else None


def passages(text: str) -> Iterator[tuple[int, int, int, list[list[str]]]]:
    """Every line, paragraph of several lines, and text of several paragraphs.

    Given as the number of words before it, its start and length in characters, and its words by line.
    """
    at, before, lines = 0, 0, []
    for line in text.split("\n"):
        lines.append((before, at, len(line), words(line)))
        at += len(line) + 1
        before += len(lines[-1][3])
    blocks = [list(block) for full, block in groupby(lines, key=lambda line: bool(line[3])) if full]
    for block in blocks:
        for first, start, length, found in block:
            yield first, start, length, [found]
        if len(block) > 1:
            yield block[0][0], block[0][1], sum(block[-1][1:3]) - block[0][1], [found for *_, found in block]
    if len(blocks) > 1:
        yield 0, 0, len(text), [found for *_, found in lines]


@dataclass(order=True, frozen=True)
class Match:
    """A passage that is similar to a template; better ones sort first."""
    distance: float
    is_window: bool
    name: str
    first: int
    n_words: int
    start: int
    length: int


def best_by_place(matches: list[Match]) -> Iterator[Match]:
    """The best match of each place.

    Two matches are in the same place if they share at least half of the longer one's words.
    """
    # By the power of two above the number of words, and the middle in steps of that size.
    held: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
    for match in sorted(matches):
        first, n, twice = match.first, match.n_words, 2 * match.first + match.n_words
        level = n.bit_length()
        near = (other for k in (level - 1, level, level + 1) for step in (-1, 0, 1)
                for other in held.get((k, (twice >> k + 1) + step), ()))
        if all(2 * (min(first + n, start + m) - max(first, start)) < max(n, m) for start, m in near):
            held[level, twice >> level + 1].append((first, n))
            yield match


def find_matches(text: str, index: TemplateIndex) -> list[Match]:
    """Every place in a text that is similar to a template."""
    ids, number, rare, templates = index.look_up(words(text))
    if not len(templates):
        return []
    matches, rare = [], rare.tolist()
    for first, start, length, lines in passages(text):
        n = sum(map(len, lines))
        next_ = bisect_left(rare, first)
        if index.always.any() or next_ < len(rare) and rare[next_] < first + n - 1:
            near = index.near(n)
            if near and (hit := index.best([w for line in lines for w in line], near)):
                matches.append(Match(-hit[0], False, hit[1], first, n, start, length))
    spans = None
    for at in templates.tolist():
        size, name, _ = index.templates[at]
        for first, similarity in zip(*(found.tolist() for found in index.windows(ids, number, at))):
            spans = spans or [m.span() for m in _WORD.finditer(text)]
            start, end = spans[first][0], spans[first + size - 2][1]
            matches.append(Match(-similarity, True, name, first, size - 1, start, end - start))
    return list(best_by_place(matches))


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, threshold: float = 0.85,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences that each document names or contains.

    Returns one row per document and licence: ``(id, license, similarity,
    start, length, matches)`` with the best matching passage (the first of
    equals) by its place in characters, and in how many places passages matched.
    Passages that share half of their words are in one place, which goes to the
    most similar template; a notice within a much longer one has its own.
    ``templates`` lists (licence, text), by default ``known_templates()``. Documents
    without a match, such as null or empty ones, give no row.
    """
    templates = templates if templates is not None else known_templates()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates, threshold)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                best: dict[str, list] = {}
                for match in sorted(find_matches(text, index), key=lambda m: (m.distance, m.start)):
                    best.setdefault(match.name, [-match.distance, match.start, match.length, 0])[3] += 1
                rows += [(doc_id, name, *found) for name, found in sorted(best.items())]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [id_col, "license", "similarity", "start", "length", "matches"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).alias("text")).filter(F.octet_length("text") > 0).mapInArrow(
        scan, f"`{id_col}` {kind}, license string, similarity double, start bigint, length bigint, matches bigint")
