"""A run-length index of the repeats in a text.

The Burrows-Wheeler transform (BWT) of a text gathers the letters that stand before equal
strings, so a repetitive text's transform has few runs of equal letters. Let two suffixes be
neighbours in lexicographic order. If the same letter stands before both, they continue a
match that began one position earlier; only where the letter changes, at the ends of a run,
does a match begin. So the matching statistics at the run ends give those of all positions:
they fall by one with each step through the text until the next sampled position.
"""

from __future__ import annotations

import numpy as np

SEPARATOR = 255  # no UTF-8 text has this byte


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffix array, by prefix doubling: in each round only suffixes that are still tied are sorted."""
    n = len(text)
    key = _words(text).byteswap()  # the first byte counts most
    order = np.argsort(key)
    starts = np.r_[True, key[order[1:]] != key[order[:-1]]]
    first = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
    rank = np.zeros(n + 1, np.int64)  # one more than the place of the first tied suffix; 0 beyond the end
    rank[order] = first + 1
    tied = np.flatnonzero(~(starts & np.r_[starts[1:], True]))
    step = 8
    while len(tied):
        at = order[tied]
        key = rank[at] << 32 | rank[np.minimum(at + step, n)]
        by = np.argsort(key)
        key, at = key[by], at[by]
        order[tied] = at
        starts = np.r_[True, key[1:] != key[:-1]]
        rank[at] = np.maximum.accumulate(np.where(starts, tied, 0)) + 1
        tied = tied[~(starts & np.r_[starts[1:], True])]
        step *= 2
    return order


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, the first one lowest; zeros follow the text."""
    out = np.r_[text, np.zeros(8, np.uint8)].astype(np.uint64)
    for k in (1, 2, 4):
        out = out[:-k] | out[k:] << np.uint64(8 * k)
    return out[: len(text)]


def match_lengths(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes are equal from each position in ``a`` and its partner in ``b`` on."""
    out, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
    limit = len(words) - np.maximum(a, b)
    while len(open_):
        x = words[a[open_] + out[open_]] ^ words[b[open_] + out[open_]]
        low = x & (~x + np.uint64(1))  # its lowest set bit lies in the first byte that differs
        out[open_] += np.where(x == 0, 8, np.bitwise_count(low - np.uint64(1)) >> 3)
        out[open_] = np.minimum(out[open_], limit[open_])
        open_ = open_[(x == 0) & (out[open_] < limit[open_])]
    return out


def repeated_spans(text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of strings of at least ``least`` bytes that occur elsewhere in ``text`` too.

    Together they cover every byte of every such string. A string may hold separators.
    """
    order = suffix_order(text)
    before = np.where(order > 0, text[order - 1].astype(np.int16), -1)  # the BWT; the first letter has none before it
    border = np.flatnonzero(before[1:] != before[:-1])  # a run ends at each, and the next begins after it
    a, b = order[border], order[border + 1]
    length = match_lengths(_words(text), a, b)
    long_ = length >= least
    starts, length = np.r_[a[long_], b[long_]], np.tile(length[long_], 2)
    return starts, starts + length
