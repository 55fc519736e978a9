"""Running medians against a brute-force version, with groups that span many blocks."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

import numpy as np

from thermopile.operators.earlier_medians import medians_of_earlier_days, ranked_values


def test_ranked_values_match_sorting():
    rng = np.random.default_rng(3)
    for size in (1, 2, 7, 64, 200):
        values, weights = rng.integers(-9, 40, size), rng.integers(1, 4, size)
        ends = rng.integers(1, size + 1, 50)
        expanded = [np.sort(np.repeat(values[:end], weights[:end])) for end in ends]
        ranks = np.array([rng.integers(1, len(part) + 1) for part in expanded])
        expected = [part[rank - 1] for part, rank in zip(expanded, ranks)]
        assert ranked_values(values, weights, ends, ranks).tolist() == expected


def test_medians_across_blocks(spark):
    """One group holds most rows, another is all ties, and a third has a single row."""
    rng = random.Random(5)
    first = dt.date(2025, 12, 28)
    rows = [("hot", first + dt.timedelta(rng.randrange(12)), rng.randrange(60)) for _ in range(400)]
    rows += [("tied", first + dt.timedelta(i % 4), 7) for i in range(40)] + [("single", first, 3)]
    df = spark.createDataFrame(rows, "key STRING, day DATE, value BIGINT")
    got = {(r["key"], r["day"]): (r["earlier_n"], r["earlier_median"])
           for r in medians_of_earlier_days(df, ["key"], "day", "value", block_rows=16).collect()}
    expected = {}
    for key, day in {(key, day) for key, day, _ in rows}:
        earlier = [v for k, d, v in rows if k == key and d < day]
        expected[key, day] = (len(earlier), median(earlier) if earlier else None)
    assert got == expected
