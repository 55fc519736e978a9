"""Periodic runs of words, found with suffix trees.

A run is a stretch of words that repeats itself after every ``period`` words
and cannot grow on either side. Each one starts anew at a Lyndon word: the
words from there to the next smaller suffix, in one of the two orders of the
alphabet. The trees of a text and of its reversal tell in constant time how far
the period reaches to both sides of such a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopile.llm.words import mix, repeated, window_hashes

LEAST_WORDS = 12


class SuffixTree:
    """The suffix tree of a sequence of positive numbers, grown by Ukkonen's algorithm.

    ``ranks`` holds the place of every suffix in sorted order; the empty suffix
    comes last in the list and first in the order.
    """

    def __init__(self, symbols: list[int]):
        self.size = len(symbols) + 1
        first, last, parent = self._grow([*symbols, 0])
        self._tour(np.array(first), np.array(last), np.array(parent), np.array([*symbols, 0]))

    def _grow(self, symbols: list[int]) -> tuple[list[int], list[int], list[int]]:
        """Start, end and parent of each edge; edge k leads to node k, and node 0 is the root."""
        width, size = max(symbols) + 1, self.size
        first, last, parent, link, child = [0], [0], [0], [0], {}
        # The active point: ``depth`` symbols down the edge of ``node`` that begins like ``symbols[edge]``.
        node = edge = depth = waiting = 0
        for at, symbol in enumerate(symbols):
            waiting += 1
            unlinked = 0
            while waiting:
                if not depth:
                    edge = at
                key = node * width + symbols[edge]
                below = child.get(key)
                if below is None:
                    inner = node
                else:
                    begin = first[below]
                    span = last[below] - begin
                    if depth >= span:
                        node, edge, depth = below, edge + span, depth - span
                        continue
                    if symbols[begin + depth] == symbol:
                        depth += 1
                        link[unlinked] = node if unlinked else 0
                        break
                    inner = len(first)
                    first.append(begin)
                    last.append(begin + depth)
                    parent.append(node)
                    link.append(0)
                    child[key] = inner
                    first[below] = begin + depth
                    parent[below] = inner
                    child[inner * width + symbols[begin + depth]] = below
                    key = inner * width + symbol
                child[key] = len(first)
                first.append(at)
                last.append(size)
                parent.append(inner)
                link.append(0)
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner if below is not None else 0
                waiting -= 1
                if node:
                    node = link[node]
                elif depth:
                    depth -= 1
                    edge = at - waiting + 1
        return first, last, parent

    def _tour(self, first: np.ndarray, last: np.ndarray, parent: np.ndarray, symbols: np.ndarray) -> None:
        """Visit the nodes in order and note, at each step, the depth at which it leaves the path before."""
        by_parent = np.lexsort((-symbols[first[1:]], parent[1:])) + 1
        bounds = np.searchsorted(parent[by_parent], np.arange(len(parent) + 1)).tolist()
        by_parent, above, spans = by_parent.tolist(), parent.tolist(), (last - first).tolist()
        depth, order, stack = [0] * len(above), [], by_parent[:bounds[1]]
        while stack:
            node = stack.pop()
            order.append(node)
            depth[node] = depth[above[node]] + spans[node]
            if bounds[node] < bounds[node + 1]:
                stack += by_parent[bounds[node]:bounds[node + 1]]
        order, depth = np.array(order), np.array(depth, np.int32)
        leaves = np.flatnonzero(last[order] == self.size)
        suffix = self.size - depth[order[leaves]]
        self.place, self.ranks = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        self.place[suffix] = leaves
        self.ranks[suffix] = np.arange(self.size)
        # Row k holds the least depth among 2^k steps.
        self.least = [depth[parent[order]]]
        while 2 << (len(self.least) - 1) <= len(order):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes from ``a`` and from ``b``, which differ, have in common.

        That is the depth of their lowest common ancestor, the least depth on
        the tour between them.
        """
        low, high = np.minimum(self.place[a], self.place[b]) + 1, np.maximum(self.place[a], self.place[b]) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.zeros(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return found


def _next_beyond(ranks: list[int], sign: int) -> list[int]:
    """For each entry, the next one that is smaller (sign 1) or greater (-1); -1 if there is none."""
    found, open_entries = [-1] * len(ranks), []
    for at, rank in enumerate(ranks):
        while open_entries and (ranks[open_entries[-1]] - rank) * sign > 0:
            found[open_entries.pop()] = at
        open_entries.append(at)
    return found


def find_runs(symbols: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Start, length and smallest period of every run of at least ``least`` and two periods.

    ``symbols`` are positive numbers; rows come by start, then period.
    """
    size = len(symbols)
    tree = SuffixTree(symbols.tolist())
    ranks = tree.ranks.tolist()
    root = np.tile(np.arange(size + 1), 2)
    following = np.array(_next_beyond(ranks, 1) + _next_beyond(ranks, -1))
    root, following = root[following >= 0], following[following >= 0]
    after = tree.common(root, following)
    del tree
    before = SuffixTree(symbols[::-1].tolist()).common(size - root, size - following)
    start, length, period = root - before, following - root + before + after, following - root
    runs = np.stack((start, period, length), axis=1)[length >= np.maximum(least, 2 * period)]
    return np.unique(runs, axis=0)[:, [0, 2, 1]]


def _runs_of_text(words: list[bytes], least: int) -> np.ndarray:
    """The runs of a text.

    A run holds every string of half its length twice. So trees are only grown
    over the stretches of words that belong to a repeated string of
    ``least / 2`` words.
    """
    half = (least + 1) // 2
    found = [np.zeros((0, 3), np.int64)]
    if len(words) < least:
        return found[0]
    number = {}
    symbols = np.array([number.setdefault(word, len(number) + 1) for word in words])
    keys, first = window_hashes(mix(symbols.astype(np.uint64)), np.zeros(len(symbols), np.int8), half)
    first = first[repeated(keys)]
    if len(first):
        steps = np.bincount(first, minlength=len(words) + 1) - np.bincount(first + half, minlength=len(words) + 1)
        edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0, prepend=False))
        for start, end in zip(edges[::2], edges[1::2]):
            if end - start >= least:
                _, own = np.unique(symbols[start:end], return_inverse=True)
                found.append(find_runs(own + 1, least) + [start, 0, 0])
    return np.concatenate(found)


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Add a struct column ``periodic`` with the periodic runs of words in every text.

    ``docs`` needs ``text``; words are parted by ASCII white space. ``runs``
    lists each run of at least ``least`` words and two periods with its
    ``start`` (a word number from 0), ``length`` and smallest ``period``, by
    start, then period. ``collapsed`` is the text with one period left of each
    run, its words joined by one space. Runs may overlap; a word stays only if
    it lies in the first period of every run that holds it. Null texts count as
    empty; a column ``periodic`` of the input is replaced. A text has to fit
    into the memory of a task, with about 500 bytes for each repeated word.
    """
    def collapsed(text: pa.Array) -> pa.Array:
        counts, runs, kept = [], [np.zeros((0, 3), np.int64)], []
        for value in text:
            words = (value.as_py() or "").encode().split()
            own = _runs_of_text(words, least)
            if len(own):
                steps = np.zeros(len(words) + 1, np.int64)
                np.add.at(steps, own[:, 0] + own[:, 2], 1)
                np.add.at(steps, own[:, 0] + own[:, 1], -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
            counts.append(len(own))
            runs.append(own)
            kept.append(b" ".join(words))
        rows = pa.StructArray.from_arrays([pa.array(column) for column in np.concatenate(runs).T.copy()],
                                          ["start", "length", "period"])
        ends = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, rows), pa.array(kept, pa.binary()).cast(pa.string())],
                                          ["runs", "collapsed"])

    kind = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
    return docs.withColumn("periodic", F.arrow_udf(collapsed, kind)("text"))
