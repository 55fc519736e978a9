"""Words, hashes and word windows of many texts at once, in numpy.

Texts come as Arrow string columns and are handled in blocks of whole texts,
so memory follows the block size and the longest single text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrays over a block take up to some 100 bytes for each byte of text.
BLOCK_BYTES = 1 << 18
# Words are separated by ASCII white space: space, tab, \n, \v, \f and \r.
IS_LETTER = np.ones(256, dtype=bool)
IS_LETTER[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2^64."""
    if len(_powers[0]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        for slot, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[slot] = np.cumprod(factors, dtype=np.uint64)
    return _powers[0], _powers[1]


@dataclass
class Block:
    """Whole texts side by side: bytes ``bounds[i]`` to ``bounds[i + 1]`` are text i."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string column into blocks of whole texts; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Block(row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` gets the hash of any span in O(1)."""
    power, _ = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * power[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes have equal hashes.

    For spans of up to some 500 bytes: it is easy to build longer ones that
    differ and still have the same hash.
    """
    _, inverse = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def number_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The number of each span, alike for exactly the same bytes, and the distinct spans in that order.

    Spans are in order and don't overlap.
    """
    if not len(starts):
        return np.zeros(0, np.int64), pa.array([], pa.large_binary())
    bounds = np.append(np.column_stack((starts, ends)).ravel(), ends[-1]).astype(np.int64)
    # Every other part is a span, the rest lies between them.
    parts = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                  [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])
    found = parts.take(pa.array(np.arange(0, 2 * len(starts), 2))).dictionary_encode()
    return found.indices.to_numpy().astype(np.int64), found.dictionary


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same in every block, whatever the length of the word."""
    numbers, distinct = number_spans(data, starts, ends)
    digests = b"".join(hashlib.blake2b(word, digest_size=8).digest() for word in distinct.to_pylist())
    return np.frombuffer(digests, "<u8")[numbers]


@dataclass
class Words:
    """The words of a block in order: byte spans and the text each belongs to."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray


def find_words(block: Block, is_letter: np.ndarray = IS_LETTER) -> Words:
    """Maximal runs of letters, by default all but ASCII white space, within each text."""
    letter = is_letter[block.data]
    edge = np.zeros(len(letter) + 1, bool)
    edge[block.bounds] = True
    change = np.ones(len(letter) + 1, bool)
    np.not_equal(letter[1:], letter[:-1], out=change[1:-1])
    change |= edge
    starts = np.flatnonzero(letter & change[:-1])
    ends = np.flatnonzero(letter & change[1:]) + 1
    return Words(starts, ends, np.searchsorted(block.bounds, starts, "right") - 1)


def window_hashes(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one text, and their first words."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = np.zeros(count, np.uint64)
    for k in range(n):
        rolled = rolled * np.uint64(BASE) + hashes[k:k + count]
    first = np.flatnonzero(text[:count] == text[n - 1:])
    return mix(rolled[first]), first


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which entries occur at least twice in ``keys``."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    twice = np.unique(twice)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def count_words(column: pa.Array) -> np.ndarray:
    """The number of words in each text; null has none."""
    counts = [np.zeros(0, np.int64)]
    for block in text_blocks(column):
        counts.append(np.bincount(find_words(block).text, minlength=len(block)))
    return np.concatenate(counts)
