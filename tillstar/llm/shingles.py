"""Hashes of word shingles, computed for many texts at once.

Words are runs without ASCII white space, A-Z folded to a-z. A text's shingles
are its distinct runs of ``size`` words; a text with fewer words is one shingle,
and one without words has none. Shingles are held as 64-bit hashes, so two
different ones are taken as equal about once in 10^19 comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SLAB = 1 << 18
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64) + np.uint64(1)
_IN_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_BASE, _STEP = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
_powers = np.zeros((2, 0), np.uint64)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _tables(n: int) -> np.ndarray:
    """Powers of an odd number modulo 2^64, and of its inverse."""
    global _powers
    if _powers.shape[1] < n:
        size = max(n, 2 * _SLAB)
        rows = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, np.uint64(base))
            steps[0] = 1
            rows.append(np.multiply.accumulate(steps))
        _powers = np.array(rows)
    return _powers


def _slab(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    inside = _IN_WORD[data]
    turn = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        turn = np.concatenate([[0], turn])
    starts, ends = turn[::2], turn[1::2]  # the last byte is a space, so every word ends
    power, inverse = _tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_FOLD[data] * power[:len(data)], out=total[1:])
    word = _mix((total[ends] - total[starts]) * inverse[starts])
    run = word[:max(0, len(word) - size + 1)].copy()
    for k in range(1, size):
        run = run * _STEP + word[k:k + len(run)]
    run = _mix(run)
    first = np.searchsorted(starts, np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            yield run[a:b - size + 1]
        elif b > a:
            short = np.uint64(b - a)
            for w in word[a:b]:
                short = np.uint64((int(short) * int(_STEP) + int(w)) & 0xFFFFFFFFFFFFFFFF)
            yield _mix(np.array([short]))
        else:
            yield np.zeros(0, np.uint64)


def shingles(texts: list[bytes], size: int = 5) -> Iterator[np.ndarray]:
    """For each text the hashes of its shingles, in order and with repeats."""
    at = 0
    while at < len(texts):
        first, total = at, 0
        while at < len(texts) and (total == 0 or total + len(texts[at]) < _SLAB):
            total += len(texts[at]) + 1
            at += 1
        yield from _slab(texts[first:at], size)
