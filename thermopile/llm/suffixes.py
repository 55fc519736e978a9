"""Suffix arrays by induced sorting and permuted common prefixes, in numpy.

Texts are uint8 arrays that end in one 0, not two; other zeros separate parts. Every step works on whole buckets of suffixes at once.
"""

from __future__ import annotations

import numpy as np


def _smaller_types(s: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts right after it."""
    n = len(s)
    differs = np.flatnonzero(s[:-1] != s[1:])
    smaller = np.ones(n, bool)
    if len(differs):
        at = np.searchsorted(differs, np.arange(n - 1))
        known = at < len(differs)
        where = differs[np.minimum(at, len(differs) - 1)]
        smaller[:-1] = np.where(known, s[where] < s[where + 1], False)
    return smaller


def _deal(before: np.ndarray, chars: np.ndarray, waiting: list[list[np.ndarray]]) -> None:
    """Append suffixes to the buckets of their first characters, in order."""
    order = np.argsort(chars, kind="stable")
    before, chars = before[order], chars[order]
    cuts = np.flatnonzero(np.diff(chars)) + 1
    for part, char in zip(np.split(before, cuts), chars[np.concatenate(([0], cuts))]):
        waiting[char].append(part)


def _sweep(s: np.ndarray, wanted: np.ndarray, buckets: range, seeds: list[np.ndarray]) -> list[np.ndarray]:
    """Order the ``wanted`` suffixes from the sorted suffixes that follow them.

    Going through ``buckets``, every suffix found so far puts its left
    neighbour at the next free place of that neighbour's bucket; the ``seeds``
    of a bucket do so after the suffixes found.
    """
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    found: list[np.ndarray] = [np.zeros(0, np.int64)] * 256
    for c in buckets:
        done = []
        block = np.concatenate(waiting[c]) if waiting[c] else np.zeros(0, np.int64)
        for seeding in (False, True):
            if seeding:
                block = seeds[c]
            while len(block):
                if not seeding:
                    done.append(block)
                before = block[block > 0] - 1
                before = before[wanted[before]]
                chars = s[before]
                same = chars == c
                if not same.all():
                    _deal(before[~same], chars[~same], waiting)
                block = before[same]
        if done:
            found[c] = np.concatenate(done)
    return found


def _induce(s: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost-smaller ones in order."""
    empty = np.zeros(0, np.int64)
    chars = s[leftmost]
    order = np.argsort(chars, kind="stable")
    cuts = np.searchsorted(chars[order], np.arange(257))
    seeds = [leftmost[order[a:b]] for a, b in zip(cuts[:-1], cuts[1:])]
    larger = _sweep(s, ~smaller, range(256), seeds)
    small = _sweep(s, smaller, range(255, -1, -1), [x[::-1] for x in larger])
    out = [np.array([len(s) - 1])]
    for c in range(256):
        out += [larger[c] if len(larger[c]) else empty, small[c][::-1]]
    return np.concatenate(out)


def _sort_named(names: np.ndarray) -> np.ndarray:
    """Order the suffixes of a string of names: pairs of named runs are named
    again, each run twice as long, until every suffix has its own name."""
    length = 1
    while True:
        follows = np.zeros(len(names), np.int64)
        follows[:-length] = names[length:] + 1
        keys = names.astype(np.int64) * (len(names) + 2) + follows
        order = np.argsort(keys, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(keys[order]) != 0)))
        names = np.empty(len(order), np.int64)
        names[order] = new
        if new[-1] == len(new) - 1 or length >= len(new):
            return order
        length *= 2


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``s`` in lexicographic order."""
    n = len(s)
    if n == 1:
        return np.zeros(1, np.int64)
    smaller = _smaller_types(s)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        # Inducing from the unsorted ones sorts the substrings between them.
        rough = _induce(s, smaller, leftmost)
        marked = np.full(n, -1)
        marked[leftmost] = np.arange(len(leftmost))
        order = marked[rough]
        order = order[order >= 0]
        ends = np.append(leftmost[1:], n - 1)
        starts, length = leftmost[order], (ends - leftmost)[order]
        fresh = np.ones(len(order), bool)
        fresh[1:] = length[1:] != length[:-1]
        same = np.flatnonzero(~fresh)
        fresh[same] = common_prefix(s, starts[same - 1], starts[same], int(length.max()) + 1) <= length[same]
        names = np.empty(len(order), np.int64)
        names[order] = np.cumsum(fresh) - 1
        leftmost = leftmost[_sort_named(names)]
    return _induce(s, smaller, leftmost)


def common_prefix(s: np.ndarray, x: np.ndarray, y: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix of suffixes ``x`` and ``y``, up to ``most``."""
    padded = np.concatenate([s, np.zeros(8 + most, np.uint8)])
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    out = np.full(len(x), most)
    open_ = np.arange(len(x))
    for at in range(0, most, 8):
        if not len(open_):
            break
        off = eight[x[open_] + at] ^ eight[y[open_] + at]
        ended = np.flatnonzero(off)
        low = off[ended] & (~off[ended] + np.uint64(1))
        out[open_[ended]] = np.minimum(at + np.log2(low.astype(np.float64)).astype(np.int64) // 8, most)
        open_ = open_[off == 0]
    return out


def permuted_common_prefixes(s: np.ndarray, order: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix in text order: the common prefix with its predecessor in
    ``order``, up to ``most``, and that predecessor (-1: none).

    Prefixes are compared only where the characters before the two suffixes
    differ; each following suffix shares one character less.
    """
    n = len(s)
    previous = np.full(n, -1)
    previous[order[1:]] = order[:-1]
    at = np.arange(n)
    fresh = (at == 0) | (previous <= 0)
    rest = np.flatnonzero(~fresh)
    fresh[rest] = s[rest - 1] != s[previous[rest] - 1]
    heads = np.flatnonzero(fresh)
    known = heads[previous[heads] >= 0]
    # A run of followers may need the full length, so compare up to most + run.
    run = np.diff(np.append(heads, n))
    length = np.zeros(n, np.int64)
    length[known] = common_prefix(s, known, previous[known], most + int(run.max()) if len(run) else most)
    head = heads[np.searchsorted(heads, at, "right") - 1]
    return np.minimum(np.maximum(length[head] - (at - head), 0), most), previous


def repeated_starts(s: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` characters from each position occur elsewhere too."""
    shared, previous = permuted_common_prefixes(s, suffix_array(s), length)
    later = np.flatnonzero(shared >= length)
    found = np.zeros(len(s), bool)
    found[later] = True
    found[previous[later]] = True
    return found
