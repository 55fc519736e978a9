"""Passages at the edges of a text that many documents share."""

from __future__ import annotations

import collections
import random

import numpy as np

from thermopile.llm import passages


def test_crowded_anchors_are_not_gathered_in_one_task(spark, monkeypatch):
    draw = random.Random(4)
    write = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    shared, other = write(500), write(230)
    texts = [write(250) + shared + (other[:215 + k % 9] if k % 3 else "") + write(250) for k in range(60)]
    texts += [texts[0], write(400)]
    most, length, search = 4000, 200, passages._search_shards

    def search_small_groups(length):
        def searched(batches):
            held = collections.Counter()

            def watched():
                for batch in batches:
                    for anchor, part in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist()):
                        held[anchor] += len(part)
                        assert held[anchor] <= most
                    yield batch
            yield from search(length)(watched())
        return searched

    monkeypatch.setattr(passages, "CROWDED_BYTES", most, raising=False)
    monkeypatch.setattr(passages, "_search_shards", search_small_groups)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.passages for r in passages.cut_repeated_passages(docs).collect()}
    times = collections.Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    for doc_id, text in enumerate(texts):
        cut = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if times[text[i:i + length]] > 1:
                cut[i:i + length] = True
        assert bytes(found[doc_id].kept) == bytes(np.frombuffer(text.encode(), np.uint8)[~cut])


def test_texts_move_once_for_all_stretches(spark, monkeypatch):
    draw = np.random.default_rng(5)
    letters = lambda n: "".join(draw.choice(list("abcdefgh "), n))
    common, rare = letters(300), letters(300)
    # Texts made up for this test: 60 share one passage, of which 2 also share another.
    texts = [letters(150) + common + letters(150) + (rare if k < 2 else "") for k in range(60)]
    plans, store = [], passages.Workspace.store

    def noted(work, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return store(work, df)

    monkeypatch.setattr(passages, "CROWDED_BYTES", 5000)
    monkeypatch.setattr(passages.Workspace, "store", noted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.passages.n_removed >= 600 for r in passages.cut_repeated_passages(docs).where("doc_id < 2").collect()} == {True}
    assert any("passage" in plan for plan in plans)
    assert sum("Join" in plan and "xxhash64(text" in plan for plan in plans) == 1
