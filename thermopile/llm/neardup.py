"""Near-duplicate documents by MinHash bands, with links confirmed exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermopile.llm.components import connected_components
from thermopile.llm.work import Workspace
from thermopile.llm.words import LOWER, Block, find_words, mix, text_blocks, word_hashes

# 32 bands of 4 minima: two sets with a similarity of 0.8 share no band with
# probability (1 - 0.8^4)^32 = 5e-8.
BANDS, BAND_ROWS = 32, 4
MINIMA = BANDS * BAND_ROWS
# The share of equal minima estimates the similarity with a standard error of
# 0.035 at 0.8; pairs below this estimate are 5 errors away from a link.
LEAST_ESTIMATE_GAP = 0.18
LEADERS = 8
_draws = np.random.Generator(np.random.PCG64(11))
FACTORS = _draws.integers(0, 2**31, (MINIMA, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _draws.integers(0, 2**32, (MINIMA, 1), dtype=np.uint32)


def _shingle_sets(block: Block, n: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``n``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none. A-Z count as a-z.
    """
    data = LOWER[block.data]
    words = find_words(block)
    hashes = word_hashes(data, words.starts, words.ends)
    cuts = np.searchsorted(words.text, np.arange(len(block) + 1))
    factor = np.uint64(0x9E3779B97F4A7C15)
    count = max(len(hashes) - n + 1, 0)
    rolled = np.zeros(count, np.uint64)
    for k in range(n):
        rolled = rolled * factor + hashes[k:k + count]
    rolled = mix(rolled)
    sets = []
    for start, end in zip(cuts[:-1], cuts[1:]):
        if end - start >= n:
            sets.append(np.unique(rolled[start:end - n + 1]))
        elif end > start:
            short = np.zeros(1, np.uint64)
            for h in hashes[start:end]:
                short = short * factor + h
            sets.append(mix(short + np.uint64(end - start)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over a set."""
    low = np.full(MINIMA, 2**32 - 1, np.uint32)
    narrow = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(narrow), 1024):
        low = np.minimum(low, (FACTORS * narrow[at:at + 1024] + SHIFTS).min(axis=1))
    return low


def _sketches(n: int):
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                sets = _shingle_sets(block, n)
                minima = np.array([_minima(s) for s in sets], np.uint32)
                bands = minima.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
                keys = np.zeros(bands.shape[:2], np.uint64)
                for k in range(BAND_ROWS):
                    keys = mix(keys + bands[:, :, k] + np.uint64(1))
                with np.errstate(over="ignore"):
                    sums = np.array([[s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)] for s in sets], np.uint64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(block)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(sums[:, 0].view(np.int64)), pa.array(sums[:, 1].view(np.int64)),
                    pa.array([m.tobytes() for m in minima], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS,
                                             keys.ravel().view(np.int64)),
                ], ["doc_id", "n_shingles", "sum_a", "sum_b", "minima", "bands"])
    return sketched


def _sets(n: int):
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(block)),
                    pa.array([s.tobytes() for s in _shingle_sets(block, n)], pa.binary()),
                ], ["doc_id", "shingles"])
    return made


def _linked(percent: int):
    """Keep the pairs whose full sets overlap by ``percent`` of their union."""
    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return confirmed


def _alike(least: float):
    """Keep the pairs with at least this share of equal minima."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32).reshape(-1, MINIMA) for k in (2, 3))
            keep = (x == y).mean(axis=1) >= least
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep))
    return compared


def _beside(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """Pairs ``a``, ``b`` with the ``value`` of both documents."""
    left = table.select(F.col("doc_id").alias("a"), F.col(value).alias("of_a"))
    right = table.select(F.col("doc_id").alias("b"), F.col(value).alias("of_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b")


def _to_best_leader(buckets: DataFrame) -> DataFrame:
    """Each document with the leader that it shares most buckets with."""
    leaders = buckets.groupBy("band", "value").agg(
        F.max_by("doc_id", F.struct("weight", -F.col("doc_id"))).alias("leader"))
    shared = (buckets.join(leaders, ["band", "value"]).where("doc_id <> leader")
              .groupBy("doc_id", "leader").agg(F.count("*").alias("bands")))
    best = F.max_by("leader", F.struct("bands", -F.col("leader")))
    return shared.groupBy(F.col("doc_id").alias("a")).agg(best.alias("b"))


def _split_buckets(buckets: DataFrame, found: DataFrame) -> DataFrame:
    """The buckets whose documents lie in several components, with these."""
    placed = buckets.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    split = placed.groupBy("band", "value").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(split.where("low < high").select("band", "value"), ["band", "value"])


def _to_leaders(apart: DataFrame) -> DataFrame:
    """Documents of each bucket with up to ``LEADERS`` others of other components."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(LEADERS))
    leaders = apart.groupBy("band", "value", slot.alias("slot")).agg(
        F.max(F.struct("weight", "doc_id", "component")).alias("leader"))
    return (apart.join(leaders, ["band", "value"]).where(F.col("component") != F.col("leader.component"))
            .select(F.col("doc_id").alias("a"), F.col("leader.doc_id").alias("b")).distinct())


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, own in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = np.frombuffer(own.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), doc_id)), pa.array(np.full(len(own), len(own))),
                                              pa.array(own)], ["doc_id", "n", "shingle"])


def _rarest_shingles(shingles: DataFrame, percent: int) -> DataFrame:
    """Those of each document's rarest shingles of which a linked document must share one.

    ``place`` numbers a document's shingles from the rarest, from 0. A linked
    document lacks at most 100 - ``percent`` in 100 of them. Shingles that no
    other document has come first and need no row.
    """
    common = shingles.groupBy("shingle").agg(F.count("*").alias("documents")).where("documents > 1")
    own = Window.partitionBy("doc_id")
    found = (shingles.join(common, "shingle").withColumn("found", F.count("*").over(own))
             .withColumn("turn", F.row_number().over(own.orderBy("documents", "shingle"))))
    return (found.withColumn("place", F.col("n") - F.col("found") + F.col("turn") - 1)
            .where(100 * F.col("place") <= (100 - percent) * F.col("n")).select("doc_id", "n", "shingle", "place"))


def _sharing_rare_shingles(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that may be linked, by their first common shingle.

    The smaller set of a pair needs fewer of its rare shingles. What follows
    the first common one bounds the intersection, so texts that are only
    somewhat alike make no pair, however many of them there are.
    """
    side = lambda end: rare.select("shingle", *(F.col(c).alias(f"{c}_{end}") for c in ("doc_id", "n", "place", "component")))
    small = side("a").where((100 + percent) * F.col("place_a") <= (100 - percent) * F.col("n_a"))
    rest = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    possible = (F.struct("n_a", "doc_id_a") < F.struct(F.col("n_b").alias("n_a"), F.col("doc_id_b").alias("doc_id_a"))) & (
        F.col("component_a") != F.col("component_b")) & ((100 + percent) * rest >= percent * (F.col("n_a") + F.col("n_b")))
    return (small.join(side("b").withColumnRenamed("shingle", "_shingle"), (F.col("shingle") == F.col("_shingle")) & possible)
            .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by ``percent`` or more.

    ``docs`` needs a unique integer ``doc_id`` and ``text``; other columns are
    ignored and rows without ``doc_id`` are left out. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links)
    and ``kept`` (whether the document is that one). Null, empty and blank
    texts have no shingles and are linked with nothing.

    Documents with equal sets are merged first. Each document is compared with
    the most typical one of its band buckets, then with up to ``LEADERS`` of
    each bucket that still holds several components. What stays apart is
    compared where rare shingles allow a link, which misses none. Pairs pass a
    comparison of all minima, then one of the full sets.
    """
    work = Workspace(docs.sparkSession, "near_duplicates")
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    sketches = work.store(texts.mapInArrow(
        _sketches(shingle_words),
        "doc_id long, n_shingles long, sum_a long, sum_b long, minima binary, bands array<long>"))
    same = ["n_shingles", "sum_a", "sum_b"]
    firsts = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    members = work.store(sketches.select("doc_id", *same).join(firsts, same, "left")
                         .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")))
    distinct = sketches.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    keys = distinct.select("doc_id", F.posexplode("bands").alias("band", "value"))
    sizes = keys.groupBy("band", "value").agg(F.count("*").alias("size")).where("size > 1")
    shared = work.store(keys.join(sizes, ["band", "value"]))
    # A text whose buckets are full is typical of its group, so it leads well.
    weights = shared.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    buckets = work.store(shared.join(weights, "doc_id").drop("size"))
    work.drop(shared)
    involved = buckets.select("doc_id").distinct()
    minima = work.store(sketches.select("doc_id", "minima").join(involved, "doc_id", "left_semi"))
    sets = work.store(texts.join(involved, "doc_id", "left_semi")
                      .mapInArrow(_sets(shingle_words), "doc_id long, shingles binary"))

    def confirm(pairs: DataFrame) -> DataFrame:
        close = _beside(pairs, minima, "minima").mapInArrow(_alike(percent / 100 - LEAST_ESTIMATE_GAP), "a long, b long")
        return work.store(_beside(close, sets, "shingles").mapInArrow(_linked(percent), "a long, b long"))

    links = confirm(_to_best_leader(buckets))
    found = connected_components(work, links)
    links = links.unionByName(confirm(_to_leaders(_split_buckets(buckets, found))))
    found = connected_components(work, links)
    apart = work.store(_split_buckets(buckets, found).select("doc_id", "component").distinct())
    shingles = sets.join(apart, "doc_id", "left_semi").mapInArrow(_single_shingles, "doc_id long, n long, shingle long")
    rare = work.store(_rarest_shingles(shingles, percent).join(apart, "doc_id"))
    links = links.unionByName(confirm(_sharing_rare_shingles(rare, percent)))
    found = connected_components(work, links)
    return work.finish(
        members.join(found.withColumnRenamed("node", "first"), "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates in ``docs``.

    The row with the smallest ``doc_id`` stays. Every row counts, also without
    an id or with one that other texts have: rows are told apart by a hash of
    id and text, and of rows that agree in both only one goes on.
    """
    work = Workspace(docs.sparkSession, "keep_one_of_each")
    keyed = docs.withColumn("_key", F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text"))
    repeated = work.store(keyed.groupBy("_key").agg(F.count("*").alias("n")).where("n > 1").select("_key"))
    firsts = work.store(keyed.join(repeated, "_key", "left_semi").groupBy("_key").agg(
        F.first(F.struct(*docs.columns)).alias("row")).select("row.*", "_key"))
    rows = keyed.join(repeated, "_key", "left_anti").select(*docs.columns, "_key").unionByName(firsts)
    found = near_duplicates(rows.select(F.col("_key").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_key"), "component_id")
    smallest = F.min_by("_key", F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))
    kept = found.join(rows.select("_key", "doc_id"), "_key").groupBy("component_id").agg(smallest.alias("_key"))
    dropped = work.store(found.join(kept, "_key", "left_anti").select("_key"))
    return rows.join(dropped, "_key", "left_anti").select(*docs.columns)
