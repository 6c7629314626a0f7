"""Simple-8b coding: as many integers as fit are packed into each 64-bit word.

The top four bits of a word select how many integers it holds and how wide they
are. An integer of more than 60 bits goes to the end of its block; the word that
stands for it holds its place there.
"""

from __future__ import annotations

import numpy as np

# Integers in a word, by selector; their width in bits is 60 // count. Selector 0 marks an escape.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 0
_SELECTOR = {int(c): s for s, c in enumerate(COUNTS) if s != ESCAPE}
_PAYLOAD = np.uint64((1 << 60) - 1)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of a block, and its escaped integers."""
    values = values.astype(np.uint64, copy=False)
    n = len(values)
    wide = values > _PAYLOAD
    escaped = values[wide]
    # The most integers that one word can take from each position on.
    best = np.ones(n, np.int64)
    highest, covered = np.where(wide, ~np.uint64(0), values), 1
    for count in COUNTS[2:].tolist():
        if count > n:
            break
        for step in range(covered, count):
            highest = np.maximum(highest[:n - step], np.where(wide[step:], ~np.uint64(0), values[step:]))
        covered = count
        fits = highest < np.uint64(1 << (60 // count))
        if not fits.any():
            break
        best[:len(fits)][fits] = count
    starts, at, jumps = [], 0, best.tolist()
    while at < n:
        starts.append(at)
        at += jumps[at]
    starts = np.array(starts, np.int64)
    taken = best[starts]
    words = np.zeros(len(starts), np.uint64)
    for count in np.unique(taken).tolist():
        rows = np.flatnonzero(taken == count)
        word = np.full(len(rows), _SELECTOR[count] << 60, np.uint64)
        for i in range(count):
            word |= (values[starts[rows] + i] & _PAYLOAD) << np.uint64(i * (60 // count))
        words[rows] = word
    words[wide[starts]] = np.arange(len(escaped), dtype=np.uint64)
    return words, escaped


def decode(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The integers of a block."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    ends = np.cumsum(counts)
    values = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector in np.unique(selectors).tolist():
        rows = np.flatnonzero(selectors == selector)
        starts, payload = ends[rows] - counts[rows], words[rows] & _PAYLOAD
        if selector == ESCAPE:
            values[starts] = escaped[payload.astype(np.int64)]
            continue
        count = int(COUNTS[selector])
        width = np.uint64(60 // count)
        low = np.uint64((1 << int(width)) - 1)
        for i in range(count):
            values[starts + i] = (payload >> (width * np.uint64(i))) & low
    return values
