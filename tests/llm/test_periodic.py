"""Periodic runs against a search over all periods."""

from __future__ import annotations

import random

import numpy as np

from tests.llm.texts import SCHEMA, make_documents
from thermopile.llm.periodic import SuffixTree, collapse_runs, find_runs


def all_runs(words, least):
    found = []
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if length >= max(least, 2 * period) and not any(
                    words[at:at + length - q] == words[at + q:at + length] for q in range(1, period)):
                found.append((at, period, length))
            at = end + 1
    return [(start, length, period) for start, period, length in sorted(found)]


def kept_words(words, runs):
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in gone)


def some_words(draw):
    words = [draw.randint(1, 3) for _ in range(draw.randint(1, 40))]
    return words if draw.random() < 0.6 else (words[:draw.randint(1, 9)] * 8)[:len(words)]


def test_suffix_tree_sorts_and_compares_suffixes():
    draw = random.Random(4)
    for _ in range(200):
        words = some_words(draw)
        tree = SuffixTree(words)
        assert np.argsort(tree.ranks).tolist() == sorted(range(len(words) + 1), key=lambda i: words[i:])
        a, b = np.triu_indices(len(words) + 1, 1)
        common = [next((k for k, (x, y) in enumerate(zip(words[i:], words[j:])) if x != y), len(words) - j) for i, j in zip(a, b)]
        assert tree.common(a, b).tolist() == common


def test_runs_of_random_words():
    draw = random.Random(5)
    for trial in range(600):
        words, least = some_words(draw), (2, 5, 12)[trial % 3]
        assert [tuple(run) for run in find_runs(np.array(words), least).tolist()] == all_runs(words, least)


def test_runs_of_texts(spark):
    draw = random.Random(6)
    made = ["\n".join(map(str, some_words(draw))) for _ in range(60)] + [" start " + "a b c " * 9 + "x " * 30 + "end"]
    rows = make_documents() + [(500 + k, text, "en", "b", 0, None, None) for k, text in enumerate(made)]
    found = collapse_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows) and sum(len(r.periodic.runs) > 0 for r in found) > 10
    for r in found:
        words = [word.decode() for word in (r.text or "").encode().split()]
        if len(words) < 3000:
            assert [tuple(run) for run in r.periodic.runs] == all_runs(words, 12)
        assert r.periodic.collapsed == kept_words(words, r.periodic.runs)
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
