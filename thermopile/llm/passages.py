"""Removal of passages that occur more than once, found with suffix arrays.

A passage is a string of ``length`` bytes inside one text. All occurrences of
equal passages must meet in one suffix array, but few passages repeat, so
texts are first cut into stretches: runs of passages that share their anchor,
the 32-byte substring with the smallest hash. Equal passages have equal
anchors, so only stretches whose anchor occurs twice or more can hold a
repeated passage, and each anchor can be dealt to a shard of its own. The
suffix array of a shard then decides exactly which passages repeat.

At the edges of a passage that very many texts share, each text adds another
stretch to the same anchor. The stretches of such a crowded anchor are not
gathered: their passages are counted by hash, which spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermopile.llm.suffixes import repeated_starts
from thermopile.llm.work import Workspace
from thermopile.llm.words import Block, prefix_hashes, span_hashes, text_blocks

PASSAGE_BYTES = 200
ANCHOR_BYTES = 32
# Anchors with equal hashes only share a shard, so fewer bits save space at no risk.
ANCHOR_BITS = 48
SHARD_BYTES = 1 << 19
# Anchors with more bytes of stretches than this are crowded. The suffix array
# of so much text takes some 100 MB.
CROWDED_BYTES = 1 << 21
# A byte that no UTF-8 text holds stands for NUL, which parts the stretches.
NUL_STAND_IN = 0xFF
# The low bits of a hash give way to its place, so that the first of several
# equal substrings is the anchor.
PLACE = np.uint64((1 << 24) - 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _stretches(block: Block, length: int) -> tuple[np.ndarray, ...]:
    """Text, anchor hash, content hash, start and end of each stretch of a block.

    ``start`` to ``end`` are bytes of the text; the passages of a stretch
    start at ``start`` to ``end - length``.
    """
    count = len(block.data) - length + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 5
    sums = prefix_hashes(block.data)
    at = np.arange(len(block.data) - ANCHOR_BYTES + 1)
    hashes = span_hashes(sums, at, at + ANCHOR_BYTES)
    least = _sliding_minimum(hashes & ~PLACE | at.astype(np.uint64) & PLACE, length - ANCHOR_BYTES + 1)
    at = at[:count]
    text = np.repeat(np.arange(len(block)), np.diff(block.bounds))[:count]
    inside = at + length <= block.bounds[text + 1]
    cut = np.ones(count, bool)
    cut[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(cut)
    end = np.append(start[1:], count) - 1 + length
    start, end = start[inside[start]], end[inside[start]]
    anchor = start + ((least[start] - start.astype(np.uint64)) & PLACE).astype(np.int64)
    return (text[start], (hashes[anchor] >> np.uint64(64 - ANCHOR_BITS)).astype(np.int64), span_hashes(sums, start, end).view(np.int64),
            start - block.bounds[text[start]], end - block.bounds[text[start]])


def _find_stretches(length: int):
    """One row for all equal stretches of a text."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                text, anchor, content, start, end = _stretches(block, length)
                order = np.lexsort((start, content, text))
                first = np.ones(len(order), bool)
                first[1:] = (text[order][1:] != text[order][:-1]) | (content[order][1:] != content[order][:-1])
                first = np.flatnonzero(first)
                one = order[first]
                rows = pa.array(text[one] + block.first)
                starts = pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), pa.array(start[order]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(anchor[one]),
                     pa.array(content[one]), pa.array((end - start)[one]), starts],
                    ["id", "digest", "anchor", "content", "size", "starts"])
    return found


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted stretch of a text."""
    for batch in batches:
        for row in range(batch.num_rows):
            text = batch.column(0)[row].as_py().encode()
            wanted = batch.column(1)[row].values
            starts, ends = (wanted.field(name).to_numpy() for name in ("start", "end"))
            yield pa.RecordBatch.from_arrays(
                [*(wanted.field(name) for name in ("anchor", "content", "copies", "crowded")),
                 pa.array([text[a:b] for a, b in zip(starts, ends)], pa.binary())],
                ["anchor", "content", "copies", "crowded", "bytes"])


def _repeated_runs(contents: list[int], copies: list[int], parts: list[bytes], length: int) -> pa.RecordBatch:
    """Runs of repeated passages in the stretches of one shard.

    A passage repeats if it also starts elsewhere in the shard, or if its
    whole stretch has several copies, of which the shard holds one.
    """
    joined = np.frombuffer(b"\0".join(p.replace(b"\0", bytes([NUL_STAND_IN])) for p in parts) + b"\0", np.uint8)
    sizes = np.array([len(p) for p in parts])
    first = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
    whole = np.arange(len(joined)) + length <= np.repeat(first + sizes, sizes + 1)
    repeats = repeated_starts(joined, length) & whole
    several = np.flatnonzero(np.array(copies) > 1)
    steps = np.zeros(len(joined) + 1, np.int64)
    steps[first[several]] += 1
    steps[first[several] + sizes[several] - length + 1] -= 1
    repeats |= np.cumsum(steps[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([0], repeats.view(np.int8), [0]))))
    starts, ends = edges[::2], edges[1::2]
    part = np.searchsorted(first, starts, "right") - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(np.array(contents, np.int64)[part]), pa.array(starts - first[part]),
         pa.array(ends - 1 + length - first[part])], ["content", "run_start", "run_end"])


def _search_shards(length: int):
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents, copies, parts, held, last = [], [], [], 0, None
        for batch in batches:
            for anchor, content, n, part in zip(*(column.to_pylist() for column in batch.columns)):
                if anchor != last and held >= SHARD_BYTES:
                    yield _repeated_runs(contents, copies, parts, length)
                    contents, copies, parts, held = [], [], [], 0
                contents.append(content)
                copies.append(n)
                parts.append(part)
                held, last = held + len(part), anchor
        if parts:
            yield _repeated_runs(contents, copies, parts, length)
    return searched


def _hash_passages(length: int):
    """The hash of every passage in the stretches."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(3).to_pylist()
            sizes = np.array([len(p) for p in parts], np.int64)
            count = sizes - length + 1
            at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            first = at + np.repeat(np.cumsum(sizes) - sizes, count)
            sums = prefix_hashes(np.frombuffer(b"".join(parts), np.uint8))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(np.repeat(column.to_numpy(), count)) for column in batch.columns[:3]), pa.array(at),
                 pa.array(span_hashes(sums, first, first + length).view(np.int64))],
                ["anchor", "content", "copies", "at", "passage"])
    return hashed


def _count_passages(work: Workspace, stretches: DataFrame, length: int) -> DataFrame:
    """Runs of repeated passages in the stretches of crowded anchors."""
    hashed = work.store(stretches.mapInArrow(
        _hash_passages(length), "anchor long, content long, copies long, at long, passage long"))
    repeated = hashed.groupBy("anchor", "passage").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    places = hashed.join(repeated, ["anchor", "passage"]).groupBy("content").agg(F.sort_array(F.collect_set("at")).alias("at"))
    apart = lambda step: lambda x, i: F.coalesce(F.abs(F.get("at", i + step) - x) > 1, F.lit(True))
    runs = F.arrays_zip(F.filter("at", apart(-1)).alias("first"), F.filter("at", apart(1)).alias("last"))
    return places.select("content", F.explode(runs).alias("run")).select(
        "content", F.col("run.first").alias("run_start"), (F.col("run.last") + length).alias("run_end"))


def _without_runs(whole_characters: bool) -> Callable[..., Column]:
    """Cut runs out of texts; the rest is a string or, in full, binary."""
    def cut(text: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for value, own in zip(text, runs):
            data = (value.as_py() or "").encode()
            kept, at, removed, spans = [], 0, 0, 0
            for a, b in sorted((r["a"], r["b"]) for r in own.as_py() or ()):
                if a > at or not spans:
                    kept.append(data[at:a])
                    spans += 1
                    at = a
                removed += max(b - at, 0)
                at = max(at, b)
            kept.append(data[at:])
            rest = b"".join(kept)
            rows.append((len(data), removed, spans, rest.decode("utf-8", "ignore") if whole_characters else rest))
        columns = list(zip(*rows)) or [[]] * 4
        return pa.StructArray.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:3]),
             pa.array(columns[3], pa.string() if whole_characters else pa.binary())],
            ["n_bytes", "n_removed", "n_spans", "kept"])

    kind = "string" if whole_characters else "binary"
    return F.arrow_udf(cut, f"struct<n_bytes: long, n_removed: long, n_spans: long, kept: {kind}>")


def cut_repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES,
                          whole_characters: bool = False) -> DataFrame:
    """Remove every byte inside a ``length``-byte string that occurs elsewhere too.

    ``docs`` needs ``doc_id`` and ``text``. Texts count as UTF-8 bytes and
    null as empty; strings never reach across documents, and all are judged on
    the input, so no copy of a repeated passage stays. Adds one struct column
    ``passages`` with ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept``, the other bytes joined: binary, or with ``whole_characters``
    a string without the characters of which a part was cut. A column ``passages``
    of ``docs`` gives way to it. Rows without or with a repeated ``doc_id`` are
    documents of their own.
    """
    work = Workspace(docs.sparkSession, "repeated_passages")
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"),
                        F.xxhash64("text").alias("digest"), F.struct(*(name for name in docs.columns if name != "passages")).alias("row"))
    texts = keyed.select("id", "digest", F.col("row.text").alias("text"))
    found = work.store(texts.where("text is not null").mapInArrow(
        _find_stretches(length), "id long, digest long, anchor long, content long, size long, starts array<long>"))
    shared = found.groupBy("anchor").agg(F.sum(F.size("starts")).alias("n"), F.sum("size").alias("bytes")).where(
        "n > 1").select("anchor", (F.col("bytes") > CROWDED_BYTES).alias("crowded"))
    stretches = work.store(found.join(shared, "anchor"))
    work.drop(found)
    # One stretch stands for all equal ones, taken from the smallest document.
    distinct = stretches.groupBy("content", "anchor", "crowded").agg(
        F.sum(F.size("starts")).alias("copies"),
        F.min(F.struct("id", "digest", F.get("starts", F.lit(0)).alias("start"), "size")).alias("at"))

    wanted = distinct.groupBy("at.id", "at.digest").agg(F.collect_list(F.struct(
        "anchor", "content", "copies", "crowded", "at.start", (F.col("at.start") + F.col("at.size")).alias("end"))).alias("wanted"))
    # Texts are large, so they move once for all stretches.
    pieces = work.store(texts.join(wanted, ["id", "digest"]).select("text", "wanted").mapInArrow(
        _cut_out, "anchor long, content long, copies long, crowded boolean, bytes binary"))
    crowded = pieces.where("crowded").drop("crowded")
    shards = pieces.where("not crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor")
    runs = shards.mapInArrow(_search_shards(length), "content long, run_start long, run_end long")
    if not crowded.isEmpty():
        runs = runs.unionByName(_count_passages(work, crowded, length))
    runs = work.store(runs)
    places = stretches.join(runs, "content").withColumn("start", F.explode("starts"))
    places = places.groupBy("id", "digest").agg(F.collect_set(F.struct(
        (F.col("start") + F.col("run_start")).alias("a"), (F.col("start") + F.col("run_end")).alias("b"))).alias("runs"))
    places = work.store(places)
    for table in (stretches, pieces, runs):
        work.drop(table)
    return (keyed.join(places, ["id", "digest"], "left")
            .select("row.*", _without_runs(whole_characters)("row.text", "runs").alias("passages")))


def keep_unrepeated_text(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``.

    Characters of which a part was cut go as a whole; untouched rows,
    null texts included, stay as they are.
    """
    cut = cut_repeated_passages(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")), length, True)
    text = F.when(F.col("passages.n_removed") == 0, F.col("row.text")).otherwise(F.col("passages.kept"))
    return cut.select(F.col("row").withField("text", text).alias("row")).select("row.*")
