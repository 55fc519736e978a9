"""Near duplicates around one template, against a comparison of all pairs."""

from __future__ import annotations

import random

from thermopile.llm.neardup import keep_one_of_each, near_duplicates


def _shingles(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}


def test_copies_on_both_sides_of_the_threshold_are_grouped_exactly(spark):
    draw = random.Random(3)
    template = [f"w{k}" for k in range(150)]
    texts = []
    for doc_id in range(120):
        words = list(template)
        for k in range(draw.randint(1, 9)):
            words[draw.randrange(150)] = f"x{draw.randrange(60)}"
        texts.append((doc_id, " ".join(words[:draw.randint(125, 150)])))
    sets = [_shingles(text) for _, text in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    got = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert len(set(component)) > 10
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(component))


def test_one_row_stays_of_copies_with_shared_or_missing_ids(spark):
    write = lambda name: " ".join(f"{name}{k}" for k in range(100))
    a, b, c, d = map(write, "abcd")
    rows = [(1, a), (1, a), (1, a), (None, b), (None, b), (2, c), (3, c + " more"), (3, d), (None, d), (4, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in keep_one_of_each(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, a), (None, b), (2, c), (3, d), (4, None), (None, "")], key=str)
