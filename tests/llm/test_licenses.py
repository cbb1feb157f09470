"""Licence notices, with and without small changes."""

from __future__ import annotations

import random

from tillstar.llm.license_texts import HEADERS, full_texts
from tillstar.llm.licenses import NOTICES, TemplateIndex, bigrams, scan_licenses, words

# Made-up texts around real notices.
PROSE = "The cat sat on the mat.\nIt was licensed to sit there."


def test_notices_are_found_in_place(make_docs):
    text = f"{PROSE}\n\nReleased under the MIT license\nmore text"
    docs = make_docs((1, text), (2, PROSE), (3, None), (4, ""), (5, "LICENSED UNDER CC  BY-NC 4.0!"), (5, "x " * 100_000))
    got = {(r.doc_id, r.license): r for r in scan_licenses(docs).collect()}
    assert set(got) == {(1, "MIT"), (5, "CC-BY-NC-4.0")}
    found = got[1, "MIT"]
    assert text[found.start:found.start + found.length] == "Released under the MIT license"
    assert found.similarity == 1.0 and found.matches == 1


def test_own_templates_over_several_lines(make_docs):
    template = "You may copy this text.\nYou may change this text.\nYou may not sell it."
    docs = make_docs((1, f"{PROSE}\n\n{template.replace('sell', 'trade')}\n\n{PROSE}"), (2, template))
    got = sorted((r.doc_id, r.license) for r in scan_licenses(docs, [("own", template)], threshold=0.8).collect())
    assert got == [(1, "own"), (2, "own")]


def test_size_bounds_lose_no_match():
    index = TemplateIndex([(n, t) for n, texts in NOTICES.items() for t in texts], 0.6)
    for notice in (t for texts in NOTICES.values() for t in texts):
        for cut in range(1, 12):
            passage = words(notice)[:cut]
            near = index.near(len(passage))
            best = index.best(passage, near) if near else None
            own, scores = bigrams(passage), []
            for n, name, template in index.templates:
                scores.append((-2 * (own & template).total() / (own.total() + template.total()), name))
            assert (best is None) == (-min(scores)[0] < 0.6)
            assert best is None or (-best[0], best[1]) == min(scores)


def test_full_texts_and_file_headers(make_docs):
    # The copyright line is made up.
    known = [*full_texts().items(), *((name, text) for name, texts in HEADERS.items() for text in texts)]
    docs = make_docs(*((i, f"Copyright 2020 Foo\n\n{text}") for i, (_, text) in enumerate(known)))
    got = {(r.doc_id, r.license) for r in scan_licenses(docs).collect()}
    assert got >= {(i, name) for i, (name, _) in enumerate(known)}


def test_notices_within_longer_lines(make_docs):
    # Made-up lines around real notices.
    header = HEADERS["Apache-2.0"][0].replace(" distributed", "\n# distributed")
    docs = make_docs((1, "Copyright 2020 Foo. Released under the MIT License. All rights reserved."),
                     (2, f"{PROSE}\n# {header}\nimport os\n{PROSE}"),
                     (3, f"{PROSE} {full_texts()['AGPL-3.0']} {PROSE}"),
                     (4, "x Released under the MIT License. " * 3 + "\nReleased under the MIT License."))
    got = {(r.doc_id, r.license): r for r in scan_licenses(docs).collect()}
    assert {(1, "MIT"), (2, "Apache-2.0"), (3, "AGPL-3.0"), (4, "MIT")} == set(got)
    assert (got[1, "MIT"].start, got[1, "MIT"].length, got[1, "MIT"].similarity) == (20, 30, 1.0)
    assert got[4, "MIT"].matches == 4


def test_windows_against_every_run_of_words():
    draw = random.Random(5)
    index = TemplateIndex([("a", "a b c a b d"), ("b", "b b b a"), ("c", "c d e f g h a b a b")], 0.6)
    for _ in range(300):
        text = draw.choices("abcdefghxy", [5, 5, 2, 2, 1, 1, 1, 1, 1, 1], k=draw.randrange(1, 40))
        ids, number, _, templates = index.look_up(text)
        for at, (size, _, template) in enumerate(index.templates):
            runs = [(bigrams(text[i:i + size - 1]) & template).total() / size for i in range(len(text) - size + 2)]
            want = [(i, s) for i, s in enumerate(runs) if s >= 0.6 and s > max(runs[max(i - 1, 0):i], default=-1)
                    and s >= max(runs[i + 1:i + 2], default=-1)]
            assert list(zip(*(found.tolist() for found in index.windows(ids, number, at)))) == want
            assert at in templates or not want


def test_empty_table(make_docs):
    assert scan_licenses(make_docs()).count() == 0
