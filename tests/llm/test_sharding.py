"""Linked rows stay together beside groups larger than a shard."""

from __future__ import annotations

import collections

import numpy as np
from pyspark.sql import functions as F

from thermopile.llm.jobs import document_shards
from thermopile.llm.sharding import _quotas, balanced_shards


def _shards_of_groups(spark, links, shards):
    """Shards of each group, if the k-th row in hash order has the k-th link."""
    ids = [r.id for r in spark.range(len(links)).orderBy(F.xxhash64("id")).collect()]
    found = balanced_shards(spark.createDataFrame(list(zip(ids, links)), "doc_id long, link string"), "link", shards).collect()
    sizes = collections.Counter(r.shard for r in found)
    assert len(found) == len(links) and max(sizes.values()) - min(sizes.values()) <= 1
    groups = collections.defaultdict(set)
    for r in found:
        groups[r.link].add(r.shard)
    return groups


def test_pair_leaves_a_shard_that_a_large_group_fills(spark):
    # Rows start in shards 0, 1, 2, 0, ...: the pair in 0 and 2.
    links = ["pair", None, "pair"] + ["hot"] * 15 + [None] * 18
    groups = _shards_of_groups(spark, links, 3)
    assert len(groups["pair"]) == 1 and len(groups["hot"]) == 2


def test_large_group_gathers_in_as_few_shards_as_can_hold_it(spark):
    assert len(_shards_of_groups(spark, ["hot"] * 42 + [None] * 6, 8)["hot"]) == 7


def test_wishes_in_a_circle_are_granted_without_room():
    wishes = np.array([[0, 3, 0, 0], [0, 0, 5, 0], [4, 0, 0, 2], [0, 0, 0, 0]])
    assert _quotas(wishes, np.zeros(4, int)).tolist() == [[0, 3, 0, 0], [0, 0, 3, 0], [3, 0, 0, 0], [0, 0, 0, 0]]
    # One free place in the last shard passes back along the wishes that are left.
    assert _quotas(wishes, np.array([0, 0, 0, 1])).tolist() == [[0, 3, 0, 0], [0, 0, 4, 0], [3, 0, 0, 1], [0, 0, 0, 0]]


def test_groups_stay_whole_where_every_row_is_linked(spark):
    sizes = [2 + k * 7 % 17 for k in range(300)]
    links = [f"g{k}" for k, size in enumerate(sizes) for _ in range(size)]
    groups = _shards_of_groups(spark, links[::2] + links[1::2], 16)
    assert sum(len(shards) > 1 for shards in groups.values()) <= 2


def test_groups_that_fill_the_shards_exactly_match_the_best_split(spark):
    groups = _shards_of_groups(spark, [f"g{k % 6}" for k in range(24)], 3)
    assert all(len(shards) == 1 for shards in groups.values())


def test_columns_with_the_names_of_results_and_steps(spark):
    docs = spark.createDataFrame([(k, f"t{k % 3}", k, 9, 9) for k in range(12)],
                                 "doc_id long, link string, position long, shard int, n int")
    found = balanced_shards(docs, "link", 2)
    assert found.columns == ["doc_id", "link", "position", "n", "shard", "slot"]
    assert all(r.position == r.doc_id and r.n == 9 and r.shard in (0, 1) for r in found.collect())


def test_empty_texts_count_as_copies(spark, tmp_path):
    texts = [None, "", None, ""] + [f"text {k}" for k in range(92)]
    rows = [(k, text, "en", "a", len(text or "")) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    assert len({r.shard for r in document_shards(spark, str(tmp_path)).where("size = 1").collect()}) == 1
