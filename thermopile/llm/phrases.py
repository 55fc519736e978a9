"""Fingerprints of the phrases that a Lempel-Ziv parse finds in a text."""

from __future__ import annotations

import base64
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

MINIMA = 64
# Words above 32 bytes, as in scripts without spaces, are parsed in pieces.
LONG_WORD = 32
# One in so many code points ends a piece.
PIECE = 8


def pieces(word: bytes) -> list[bytes]:
    """A long word cut after code points that a hash of its last four bytes picks.

    The cuts move with the text, so an edit changes only the pieces around it.
    """
    data = np.frombuffer(b"\0\0\0" + word, np.uint8).astype(np.uint32)
    last_four = data[3:] | data[2:-1] << 8 | data[1:-2] << 16 | data[:-3] << 24
    picked = (last_four * np.uint32(0x9E3779B1) >> np.uint32(16)) % PIECE == 0
    ends = np.flatnonzero(picked[:-1] & (data[4:] & 0xC0 != 0x80)) + 1
    return [word[a:b] for a, b in zip([0, *ends], [*ends, len(word)])]


def phrases(text: bytes) -> set[bytes]:
    """The dictionary of an LZ78 parse over words.

    Each phrase is the longest phrase seen before plus the next word; the last
    one may be incomplete.
    """
    seen: set[bytes] = set()
    phrase = b""
    for word in text.split():
        for part in [word] if len(word) <= LONG_WORD else pieces(word):
            phrase += part
            if phrase in seen:
                phrase += b" "
            else:
                seen.add(phrase)
                phrase = b""
    return seen


def _smallest_hashes(text: bytes) -> bytes:
    hashes = np.fromiter(map(crc32, phrases(text)), np.uint32)
    hashes ^= hashes >> np.uint32(16)
    hashes = np.unique(hashes * np.uint32(0x85EBCA6B))
    return hashes[:MINIMA].astype("<u4").tobytes()


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The smallest 64 phrase hashes of each text, in base64; null counts as empty."""
    return pa.array([base64.b64encode(_smallest_hashes((t.as_py() or "").encode())).decode() for t in text],
                    pa.string())


def _likeness(a: str | None, b: str | None) -> float | None:
    if a is None or b is None:
        return None
    if a == b:
        return 1.0
    x, y = (np.frombuffer(base64.b64decode(v), "<u4") for v in (a, b))
    both = np.concatenate([x, y])
    both.sort()
    common = both[1:][both[1:] == both[:-1]]
    either = both[np.concatenate(([True], both[1:] != both[:-1]))][:MINIMA]
    return float(np.count_nonzero(common <= either[-1]) / len(either))


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated share of phrases that two fingerprinted texts have in common.

    It is 1 for equal fingerprints, those of two empty texts included, and
    exact when both texts have at most 64 phrases; null if either is null.
    """
    return pa.array([_likeness(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())
