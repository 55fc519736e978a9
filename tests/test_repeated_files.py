"""The most similar file of each file, compared with a brute-force version."""

from __future__ import annotations

import random

from thermopile.operators.repeated_files import most_similar_files


def test_files_across_several_blocks(spark):
    """Made-up files: all share a first line; some are whole, cut or edited copies; one has only a line of its own."""
    rng = random.Random(11)
    files = {}
    for i in range(150):
        source = files[rng.choice(sorted(files))] if i % 3 == 2 else None
        text = list(source) if source else ["city;temp"] + [f"{rng.choice('abc')};{rng.randrange(9)}" for _ in range(12)]
        if i % 4 == 1:
            text = text[:rng.randrange(1, len(text) + 1)]
        if i % 5 == 2:
            text[-1] = text[-1].upper() + "\r"
        files[f"{rng.choice('AZaé')}{i}.txt"] = text
    files["alone.txt"] = [""]
    rows = [(name, at, line) for name, text in files.items() for at, line in enumerate(text)]
    df = spark.createDataFrame(rows + rows[::7], "file_name STRING, line_no BIGINT, line STRING")
    got = {r["file_name"]: tuple(r)[1:] for r in most_similar_files(df).collect()}
    expected = {}
    for name, text in files.items():
        ranked = min((-sum(a == b for a, b in zip(text, other)), other_name.encode(), other_name)
                     for other_name, other in files.items() if other_name != name)
        shared = -ranked[0]
        expected[name] = (len(text), ranked[2] if shared else None, shared, shared / len(text))
    assert got == expected


def test_no_lines(spark):
    empty = spark.createDataFrame([], "file_name STRING, line_no BIGINT, line STRING")
    assert most_similar_files(empty).collect() == []
