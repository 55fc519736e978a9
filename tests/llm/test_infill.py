"""Rearranged texts against plain slicing, and back."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import SCHEMA, make_documents
from thermopile.llm.infill import BLOCK_BYTES, CutIndex, fill_in_middle, restored_text

# Made up: the last three hold markers or the parts of one.
ROWS = make_documents() + [(1000 + k, text, "en", "b", 0, None, None) for k, text in enumerate(
    ["漢é" * BLOCK_BYTES, "a<P>b", "<M>", "<P <S"])]


def expected(doc_id, text, seed):
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    n = len(text)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, suffix, middle = "<P>" + text[:a], "<S>" + text[b:], "<M>" + text[a:b]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, suffix + prefix + middle
    return n, "psm", a, b - a, prefix + suffix + middle


@pytest.mark.parametrize("seed", [1, 2])
def test_every_text_is_rearranged_and_restored(spark, seed):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3).withColumn("infill", F.lit("clash"))
    found = fill_in_middle(docs, seed).withColumn("back", restored_text(F.col("infill.output"), F.col("infill.form"))).collect()
    assert len(found) == len(ROWS)
    assert {r.infill.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r.infill) == expected(r.doc_id, r.text or "", seed)
        assert r.back == (r.text or "")


def test_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0


def test_cuts_between_words():
    text = "  one twö\n三 four " * 300
    index = CutIndex(np.frombuffer(text.encode(), np.uint8), "words")
    starts = [0] + [word.start() for word in re.finditer(r"\S+", text)][1:]
    assert index.units == len(starts)
    for unit, start in enumerate([*starts, len(text)]):
        assert index.find(unit) == (len(text[:start].encode()), start)
    assert CutIndex(np.frombuffer(b" \n", np.uint8), "words").units == 1
