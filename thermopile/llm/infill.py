"""Fill-in-the-middle training texts: prefix, suffix and middle change places.

Cuts fall between units of a text, code points or words, but texts are stored
as UTF-8 bytes. A Fenwick tree over blocks of bytes counts the units and code
points in each block. To find the place of a unit, a descent through the tree
picks its block, and only that block is searched.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermopile.llm.words import IS_LETTER

BLOCK_BYTES = 1024
# What stands before the prefix, the suffix and the middle in the output.
MARKERS = ("<P>", "<S>", "<M>")
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


def _starts_of_words(data: np.ndarray) -> np.ndarray:
    """A unit is a word with the white space after it; the first also holds what stands before it."""
    letter = IS_LETTER[data]
    starts = letter.copy()
    starts[1:] &= ~letter[:-1]
    starts[:np.argmax(starts) + 1] = False
    starts[0] = True
    return starts


UNITS = {"characters": lambda data: (data & 0xC0) != 0x80, "words": _starts_of_words}


class CutIndex:
    """Finds the byte and the code point at which any unit of one text starts."""

    def __init__(self, data: np.ndarray, unit: str = "characters"):
        self.length = len(data)
        self.starts = [UNITS[unit](data), UNITS["characters"](data)] if len(data) else [np.zeros(0, bool)] * 2
        counts = [np.add.reduceat(s, np.arange(0, len(s), BLOCK_BYTES), dtype=np.int64) if len(s) else [] for s in self.starts]
        totals = np.concatenate((np.zeros((1, 2), np.int64), np.cumsum(np.array(counts).T.reshape(-1, 2), axis=0)))
        node = np.arange(1, len(totals))
        # Node i of the tree counts the blocks from i without its lowest set bit up to i.
        self.tree = [(0, 0), *map(tuple, (totals[node] - totals[node & (node - 1)]).tolist())]
        self.units, self.characters = totals[-1].tolist()

    def find(self, unit: int) -> tuple[int, int]:
        """Bytes and code points before unit number ``unit``; the end of the text for the number of units."""
        block = characters = 0
        step = 1 << len(self.tree).bit_length()
        while step:
            if block + step < len(self.tree) and self.tree[block + step][0] <= unit:
                block += step
                unit -= self.tree[block][0]
                characters += self.tree[block][1]
            step >>= 1
        first = block * BLOCK_BYTES
        if first >= self.length:
            return self.length, characters
        at = first + int(np.flatnonzero(self.starts[0][first:first + BLOCK_BYTES])[unit])
        return at, characters + int(np.count_nonzero(self.starts[1][first:at]))


def _arrange(unit: str, markers: tuple[str, str, str]):
    before_prefix, before_suffix, before_middle = (m.encode() for m in markers)

    def arranged(text: pa.Array, draws: pa.Array) -> pa.Array:
        rows = []
        for value, (first, second, plain, order) in zip(text, draws.to_pylist()):
            data = (value.as_py() or "").encode()
            index = CutIndex(np.frombuffer(data, np.uint8), unit)
            if not data or plain % 100 >= 100 - PLAIN_PERCENT or any(m.encode() in data for m in markers):
                rows.append((index.units, "plain", None, None, data))
                continue
            cuts = sorted((first % (index.units + 1), second % (index.units + 1)))
            (a, a_characters), (b, b_characters) = map(index.find, cuts)
            prefix, middle, suffix = before_prefix + data[:a], before_middle + data[a:b], before_suffix + data[b:]
            spm = order % 100 < SUFFIX_FIRST_PERCENT
            rows.append((index.units, "spm" if spm else "psm", a_characters, b_characters - a_characters,
                         suffix + prefix + middle if spm else prefix + suffix + middle))
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
        return pa.StructArray.from_arrays([*arrays[:4], arrays[4].cast(pa.string())],
                                          ["n_units", "form", "prefix_chars", "middle_chars", "output"])

    return F.arrow_udf(arranged, "struct<n_units: long, form: string, prefix_chars: long, middle_chars: long, output: string>")


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str = "characters",
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Add a struct column ``infill`` with the rearranged text of every document.

    ``docs`` needs ``doc_id`` and ``text``. Both cuts and the form follow from
    ``seed`` and ``doc_id`` alone, so reruns agree and rows with the same id
    are cut alike. ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) or ``plain``: the text as it is, for a tenth of
    the texts, empty ones and those that hold a marker. Null texts count as
    empty and null ids as an empty id. ``unit`` is ``characters`` or
    ``words``; lengths are in code points and null for plain texts. A column
    ``infill`` of the input is replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)))
    return docs.withColumn("infill", _arrange(unit, markers)(F.col("text"), draws))


def restored_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    before_prefix, before_suffix, before_middle = (re.escape(m) for m in markers)
    psm = f"(?s)^{before_prefix}(.*){before_suffix}(.*){before_middle}(.*)$"
    spm = f"(?s)^{before_suffix}(.*){before_prefix}(.*){before_middle}(.*)$"
    return (F.when(form == "psm", F.regexp_replace(output, psm, "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, spm, "$2$3$1")).otherwise(output))
