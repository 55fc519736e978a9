"""Tolerant comparison of tables against a pairing found by trying every path."""

from __future__ import annotations

import math
import random

import pytest

from thermopile.operators.round_trip import TOLERANCE, compare_modes


def close(x, y):
    if x is None or y is None or isinstance(x, str):
        return x == y
    return x == y or (math.isnan(x) and math.isnan(y)) or (
        math.isfinite(x) and math.isfinite(y) and abs(x - y) <= TOLERANCE * max(abs(x), abs(y)))


def left_over(a, b):
    partner = {}

    def pair(i, tried):
        for j, row in enumerate(b):
            if j not in tried and all(map(close, a[i], row)):
                tried.add(j)
                if j not in partner or pair(partner[j], tried):
                    partner[j] = i
                    return True
        return False

    return len(a) + len(b) - 2 * sum(pair(i, set()) for i in range(len(a)))


def unmatched(spark, a, b, schema):
    found = {mode: n for mode, _, n in compare_modes(spark.createDataFrame(a, schema), spark.createDataFrame(b, schema))}
    assert found["equal"] == found["equivalent"]
    return found["equal"]


@pytest.mark.parametrize("a, b, expected", [
    ([1.0, 2.0, 2 + 1e-9], [1.0, 1 + 1e-9, 2.0], 2),
    ([1e6, 1e300, -5e-9], [1e6 + 0.01, 1e300 * (1 + 1e-9), -5e-9], 0),
    ([1.0, 0.0, -1.0], [1.1, 1e-300, 1.0], 4),
    ([None, math.nan, math.inf, 0.0], [math.nan, None, -math.inf, -0.0], 2),
    ([], [1.0], 1),
])
def test_numbers_of_any_size(spark, a, b, expected):
    assert unmatched(spark, [(x,) for x in a], [(x,) for x in b], "x double") == expected


def test_competing_partners(spark):
    draw = random.Random(3)
    number = lambda: draw.choice([1.0, -40.0]) * (1 + 1e-8 * draw.randint(0, 7))
    rows = lambda: [(draw.choice("ab"), number(), None if draw.random() < 0.1 else number()) for _ in range(70)]
    a, b = rows(), rows()
    assert 0 < unmatched(spark, a, b, "t string, x double, y double") == left_over(a, b)


def test_long_chain_of_partners(spark):
    # Every row has two partners but the last; pairing each with its nearest leaves the first alone.
    step = 1.4e-8
    a = [(1 + step * 2 * k,) for k in range(6)]
    b = [(1 + step * (2 * k + 1),) for k in range(6)] * 2
    assert unmatched(spark, a * 3, b, "x double") == left_over(a * 3, b)
