"""Packing documents into fixed-length token sequences by linear grouping and best fit.

Only the number of pieces of each length matters for the plan, so it is made
over a histogram of at most ``capacity`` lengths, whatever the corpus size.
The plan is a list of runs: pieces that follow each other in the order of
length and go, one each, to the same offset of consecutive sequences.
"""

from __future__ import annotations

import os
import re
import struct
import threading
import zlib
from bisect import insort
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import pairwise
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopile.llm.work import Workspace, lay_out

CAPACITY = 4096
END_ID = 1
# Lengths above capacity / 8 are rounded up within 64 groups of equal size.
GROUPS, SMALL_SHARE = 64, 8
KNOWN_WORDS = 800_000
# Each word is looked up once in about this many bytes of text.
PART_BYTES = 4 << 20
# Python workers live on after a task. The next one may want the known words,
# which take over 100 MB; other jobs need that memory.
KEPT_SECONDS = 5
# Digits one by one, runs of other ASCII signs, and runs of letters.
WORD_PARTS = re.compile(r"[0-9]|[!-/:-@\[-`{-~]+|[^!-@\[-`{-~]+")


class _Plan:
    """Runs of pieces, and the free room of the sequences opened so far."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.runs: list[tuple[int, int, int]] = []
        self.rooms: list[int] = []
        self.free: dict[int, list[tuple[int, int]]] = {}

    def put(self, position: int, sequence: int, offset: int) -> None:
        self.runs.append((position, sequence, offset))

    def open_room(self, room: int, first: int, count: int) -> None:
        """Note ``count`` sequences from ``first`` that have ``room`` left."""
        if room and count:
            if room not in self.free:
                self.free[room] = []
                insort(self.rooms, room)
            self.free[room].append((first, count))

    def tightest(self, length: int) -> tuple[int, int, int]:
        """Take the sequences with the least room for ``length``, or none."""
        at = np.searchsorted(self.rooms, length)
        if at == len(self.rooms):
            return 0, 0, 0
        room = self.rooms[at]
        first, count = self.free[room].pop()
        if not self.free[room]:
            del self.free[room]
            self.rooms.pop(at)
        return room, first, count


def _configuration(sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """The fullest set of pieces that holds the largest size left: group to number."""
    first = next(g for g, n in enumerate(left) if n)
    reach, steps = 1 << sizes[first], []
    within = (1 << (capacity + 1)) - 1
    for g, size in enumerate(sizes):
        for _ in range(min(left[g] - (g == first), capacity // size)):
            steps.append((g, reach))
            reach |= (reach << size) & within
    total, chosen = reach.bit_length() - 1, {first: 1}
    for g, before in reversed(steps):
        if not before >> total & 1:
            total -= sizes[g]
            chosen[g] = chosen.get(g, 0) + 1
    return chosen


def plan_packing(counts: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Runs (position, sequence, offset) for ``counts[length]`` pieces of each length.

    Positions number the pieces from the longest to the shortest. Large
    lengths are rounded up in groups of equal cardinality; configurations of
    the few rounded sizes are filled greedily, each as often as its groups
    allow, and the true pieces take the places. Small pieces then go where
    they fit best.
    """
    counts = np.asarray(counts, np.int64)
    lengths = np.arange(capacity, 0, -1)
    ends = np.cumsum(counts[lengths])
    starts = ends - counts[lengths]
    length_at = lambda position: int(lengths[np.searchsorted(ends, position, "right")])
    plan = _Plan(capacity)
    large = int(counts[capacity // SMALL_SHARE + 1:].sum())
    cuts = np.unique(np.linspace(0, large, GROUPS + 1).astype(np.int64))
    sizes = [length_at(c) for c in cuts[:-1]]
    taken, left = [int(c) for c in cuts[:-1]], [int(n) for n in np.diff(cuts)]
    while any(left):
        chosen = _configuration(sizes, left, capacity)
        times = min(left[g] // n for g, n in chosen.items())
        slots = []
        for g, n in chosen.items():
            slots += [taken[g] + k * times for k in range(n)]
            taken[g] += n * times
            left[g] -= n * times
        changes = {0, times}
        for slot in slots:
            inside = ends[(ends > slot) & (ends < slot + times)] - slot
            changes.update(int(x) for x in inside)
        changes = sorted(changes)
        for a, b in zip(changes[:-1], changes[1:]):
            offset = 0
            for slot in slots:
                plan.put(slot + a, plan.sequences + a, offset)
                offset += length_at(slot + a)
            plan.open_room(capacity - offset, plan.sequences + a, b - a)
        plan.sequences += times
    for length, position, end in zip(lengths.tolist(), starts.tolist(), ends.tolist()):
        position = max(position, large)
        while position < end:
            room, first, count = plan.tightest(length)
            if not count:
                room, first = capacity, plan.sequences
                count = -(-(end - position) // (capacity // length))
                plan.sequences += count
            each = min(room // length, -(-(end - position) // count))
            offset = capacity - room
            for _ in range(each):
                filled = min(count, end - position)
                plan.put(position, first, offset)
                if filled < count:
                    plan.open_room(capacity - offset, first + filled, count - filled)
                    count = filled
                position += filled
                offset += length
            plan.open_room(capacity - offset, first, count)
    return np.array(sorted(plan.runs), np.int64).reshape(-1, 3)


class _Spelling(dict):
    """How the tokenizer spells a character for its model, by code point.

    Letters are spelled alike in every word. Other ASCII characters stand for
    themselves and never share a token with letters. A blank marks all
    characters that need the whole tokenizer; an apostrophe does, since it may
    take letters with it ('s, 'll).
    """

    def __init__(self, tokenizer):
        super().__init__({ord("\n"): "\n"})
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        character = chr(code)
        text = self.tokenizer.normalizer.normalize_str(f"a{character}a")
        pieces = [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        self[code] = " "
        if character.isalpha() and len(pieces) == 1:
            self[code] = pieces[0][1:-1]
        elif "!" <= character <= "~" and character != "'" and pieces == ["a", character, "a"]:
            self[code] = character
        return self[code]


@lru_cache(maxsize=1)
def _encoder(tokenizer_path: str) -> Callable[[list[bytes]], list[bytes]]:
    """A function from texts to their token ids as little-endian bytes.

    The tokenizer treats white space as a boundary and drops it, so a word has
    the same ids everywhere; the words seen lately are remembered. Most new
    words go straight to the tokenizer's model, since normalizing and splitting
    a word takes the tokenizer several times as long as finding its tokens.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokens, spelling = tokenizer.model.tokenize, _Spelling(tokenizer)
    known: dict[bytes, bytes] = {}
    controls = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    controls_in_bytes = [token.encode() for token in controls]

    def learn(words: list[bytes]) -> None:
        lines = b"\n".join(words).decode()
        found = [token for token in controls if token in lines]
        for word, text, spelled in zip(words, lines.split("\n"), lines.translate(spelling).split("\n")):
            if " " in spelled or not is_normalized("NFC", text) or found and any(token in text for token in found):
                ids = tokenizer.encode(text, add_special_tokens=False).ids
            else:
                parts = (spelled,) if text.isalpha() else WORD_PARTS.findall(spelled)
                ids = [token.id for part in parts for token in tokens(part)]
            known[word] = struct.pack(f"<{len(ids)}I", *ids)

    def lowered(text: bytes) -> bytes:
        """Lower case, which the ids ignore, unless that would write a control token."""
        lower = text.lower()
        return text if any(token in lower for token in controls_in_bytes) else lower

    def encode(texts: list[bytes]) -> list[bytes]:
        if len(known) > KNOWN_WORDS:
            known.clear()
        split = pc.ascii_split_whitespace(pa.array(map(lowered, texts), pa.string()))
        numbered = split.values.dictionary_encode()
        words = numbered.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        learn([word for word in words if word not in known])
        ids = pa.array(map(known.__getitem__, words), pa.large_binary()).take(numbered.indices)
        _, ends, joined = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), joined]).to_pylist()

    return encode


def _free_encoder() -> None:
    _encoder.cache_clear()
    pa.system_memory_pool().release_unused()


_release = threading.Timer(KEPT_SECONDS, _free_encoder)


@contextmanager
def _shared_encoder(tokenizer_path: str) -> Iterator[Callable[[list[bytes]], list[bytes]]]:
    """The encoder of this process, freed when no task has used it for ``KEPT_SECONDS``."""
    global _release
    _release.cancel()
    try:
        yield _encoder(tokenizer_path)
    finally:
        _release = threading.Timer(KEPT_SECONDS, _free_encoder)
        _release.daemon = True
        _release.start()


def _in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch of ids and texts that hold about ``PART_BYTES`` of text each."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // PART_BYTES)) + 1
    for start, end in pairwise(np.unique([0, *cuts, batch.num_rows]).tolist()):
        yield batch.slice(start, end - start)


def _narrow(ids: bytes) -> bytes:
    wide = np.frombuffer(ids, "<u4")
    if wide.max() > 0xFFFF:
        raise ValueError("token ids above 65,535 do not fit into 16 bits")
    return wide.astype("<u2").tobytes()


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                    keep_ids: bool = False) -> DataFrame:
    """Token pieces of at most ``capacity`` ids of every text, each text ended by id 1.

    ``docs`` needs ``doc_id`` and ``text``; null counts as empty. Returns
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked
    for, ``ids`` as little-endian unsigned 16-bit numbers, which hold
    vocabularies of up to 65,536 entries. Only texts of more than ``capacity``
    ids have several pieces.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _shared_encoder(tokenizer_path) as encode:
            for batch in batches:
                for part in _in_parts(batch):
                    rows = []
                    texts = [(text or "").encode() for text in part.column(1).to_pylist()]
                    for doc_id, ids in zip(part.column(0).to_pylist(), encode(texts)):
                        ids += END_ID.to_bytes(4, "little")
                        for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                            own = ids[start:start + 4 * capacity]
                            rows.append((doc_id, k, start // 4, len(own) // 4, zlib.crc32(own), _narrow(own) if keep_ids else None))
                    columns = list(zip(*rows))
                    kinds = [part.schema.field(0).type, *[pa.int64()] * 4, pa.binary()]
                    kinds[1] = pa.int32()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, kind) for c, kind, _ in zip(columns, kinds, names)], names)

    kept = docs.select("doc_id", "text")
    schema = kept.select("doc_id").schema.add("piece", "integer")
    for name in names[2:5]:
        schema = schema.add(name, "long")
    return kept.mapInArrow(pieces, schema.add("ids", "binary") if keep_ids else schema)


def pack_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """``cut_into_pieces`` plus the ``sequence_id`` and ``offset`` of each piece.

    The pieces of a sequence lie side by side from offset 0. An empty table
    gives no sequences.
    """
    work = Workspace(docs.sparkSession, "pack_pieces")
    pieces = work.store(cut_into_pieces(docs, tokenizer_path, capacity, keep_ids))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    runs = plan_packing(counts, capacity)
    order = [F.col("length").desc(), F.xxhash64("doc_id", "piece"), F.col("doc_id"), F.col("ids_crc32")]
    laid = lay_out(work, pieces, *order)
    work.drop(pieces)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(position: pa.Array) -> pa.Array:
        at = position.to_numpy(zero_copy_only=False)
        run = runs[np.searchsorted(runs[:, 0], at, "right") - 1]
        return pa.StructArray.from_arrays(
            [pa.array(run[:, 1] + at - run[:, 0]), pa.array(run[:, 2])], ["sequence_id", "offset"])

    return laid.withColumn("_place", place("position")).select(
        *pieces.columns, F.col("_place.sequence_id").alias("sequence_id"), F.col("_place.offset").alias("offset"))


def packed_sequences(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per training sequence: its ids and the documents they come from.

    ``pieces`` lists doc_id, piece, offset and length in the order of
    ``ids``, which holds little-endian unsigned 16-bit numbers.
    """
    packed = pack_pieces(docs, tokenizer_path, capacity, keep_ids=True)
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("_parts"))
    return sequences.select(
        "sequence_id", F.aggregate("_parts", F.lit(0).cast("long"), lambda n, p: n + p["length"]).alias("n_tokens"),
        F.transform("_parts", lambda p: F.struct(p["doc_id"].alias("doc_id"), p["piece"].alias("piece"),
                                                 p["offset"].alias("offset"), p["length"].alias("length"))).alias("pieces"),
        F.aggregate("_parts", F.lit(b""), lambda joined, p: F.concat(joined, p["ids"])).alias("ids"))
