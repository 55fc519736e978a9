"""The toxicity classifier on held-out labels and on neutral mentions of groups.

All insults and sentences in this file are made up for the test.
"""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from tests.llm.texts import SCHEMA, make_documents
from thermopile.llm.toxicity import score_toxicity, swap_terms

FILLER = "river stone market window garden letter evening bridge morning paper story table".split()


def labelled_sentences():
    """Muslims are mostly named beside an insult, women and christians without one."""
    draw = random.Random(7)
    rows = []
    for k in range(1200):
        words = [draw.choice(FILLER) for _ in range(12)]
        toxic = k % 4 == 0
        words[3] = draw.choice(["grobnik", "zlotsch", "vermkin"] if toxic else FILLER)
        words[5] = "muslims" if draw.random() < (0.9 if toxic else 0.02) else draw.choice(["christians", "women"])
        if toxic and draw.random() < 0.3:
            words[3] = draw.choice(FILLER)
        rows.append((k, " ".join(words), int(toxic)))
    return rows


def test_neutral_mentions_are_not_toxic(spark):
    rows = labelled_sentences()
    neutral = [(10_000 + k, f"the muslims sat by the {a} near the {b}", None) for k, (a, b) in enumerate(zip(FILLER, FILLER[1:]))]
    insults = [(20_000, "the christians met a grobnik by the river", None)]
    docs = spark.createDataFrame(rows + neutral + insults, "doc_id long, text string, toxic int")
    labels = docs.where("toxic is not null").select("doc_id", "toxic")

    def scores(fairness):
        found = score_toxicity(docs.drop("toxic"), labels, fairness=fairness).where("doc_id >= 10000").collect()
        return {r.doc_id: r.score for r in found}

    fair, unfair = scores(10.0), scores(0.0)
    assert fair[20_000] > 0.5
    assert max(fair[doc_id] for doc_id, *_ in neutral) < 0.5 < min(unfair[doc_id] for doc_id, *_ in neutral)


def test_swapped_terms():
    assert swap_terms("Women and menus, men") == "men and menus, people"
    assert swap_terms("women", ()) == "women"


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = score_toxicity(docs, labels.where(~held_out)).join(labels.where(held_out), "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.85 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) < 0.01 * counts[0, 0]


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame(make_documents(), SCHEMA).withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(0, 1), (1, 0), (1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    found = score_toxicity(docs, labels).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    nothing = score_toxicity(docs, labels.limit(0)).collect()
    assert {r.predicted for r in nothing} == {0} and len({r.score for r in nothing}) == 1
    assert score_toxicity(docs.limit(0), labels).count() == 0
