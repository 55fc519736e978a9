"""Quality rules from how much of a text lies in repeated word runs and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from thermopile.llm.words import Block, find_words, mix, number_spans, repeated, text_blocks, window_hashes

# Largest share of a text's word characters that may lie in word runs of this
# length found twice or more in the text. Both occurrences count, so the
# shares are twice those usual for rules that count later occurrences only.
RUN_LIMITS = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
# Largest share of word characters in lines that equal an earlier line.
LINE_LIMIT = 0.20
MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars",
            *(f"run_chars_{n}" for n in RUN_LIMITS))


def _covered(first: np.ndarray, n: int, count: int) -> np.ndarray:
    """Which of ``count`` words lie in a run of ``n`` words that starts at ``first``."""
    steps = np.zeros(count + 1, np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, first + n, -1)
    return np.cumsum(steps[:-1]) > 0


def _measure(block: Block) -> dict[str, np.ndarray]:
    size, data, bounds = len(block), block.data, block.bounds
    words = find_words(block)
    hashes = mix(number_spans(data, words.starts, words.ends)[0].astype(np.uint64) + np.uint64(1))
    leading = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    chars = leading[words.ends] - leading[words.starts]
    per_text = lambda weights: np.bincount(words.text, weights, size).astype(np.int64)
    salt = mix(np.arange(size, dtype=np.uint64) + np.uint64(1))
    out = {"n_words": np.bincount(words.text, minlength=size), "word_chars": per_text(chars)}

    symbol = np.zeros(256, np.int64)
    symbol[list(SYMBOLS)] = 1
    symbols = np.concatenate(([0], np.cumsum(symbol[data])))
    out["n_symbols"] = symbols[bounds[1:]] - symbols[bounds[:-1]]

    # Lines: cut after every \n and at the bounds of texts; only those with a word count.
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.union1d(bounds[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - ((ends > starts) & (data[ends - 1] == 0x0A))
    before = np.searchsorted(words.starts, starts)
    filled = np.searchsorted(words.starts, ends) > before
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(bounds, starts, "right") - 1
    line, distinct = number_spans(data, starts, ends)
    keys = text * len(distinct) + line
    _, firsts = np.unique(keys, return_index=True)
    later = np.ones(len(keys), bool)
    later[firsts] = False
    out["n_dup_lines"] = np.bincount(text[later], minlength=size)
    upto = np.concatenate(([0], np.cumsum(chars)))
    line_chars = upto[np.searchsorted(words.starts, ends)] - upto[np.searchsorted(words.starts, starts)]
    out["dup_line_chars"] = np.bincount(text[later], line_chars[later], size).astype(np.int64)

    for n in (3, *RUN_LIMITS):
        runs, first = window_hashes(hashes, words.text, n)
        twice = repeated(runs ^ salt[words.text[first]])
        covered = _covered(first[twice], n, len(hashes))
        out["n_repeat_words" if n == 3 else f"run_chars_{n}"] = per_text(covered if n == 3 else chars * covered)
    return out


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def repetition(text: pa.Array) -> pa.Array:
    """Counts of words, symbols and repetition in each text; all 0 for null."""
    parts = [_measure(block) for block in text_blocks(text)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([p[name] for p in parts]) if parts else [], pa.int64()) for name in MEASURES], MEASURES)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measure every text of ``docs`` and decide whether it is worth training on.

    ``docs`` needs ``text``. Adds one struct column ``quality`` with the
    measures, ``base_failed`` and the verdict ``kept``; a column of that name
    is replaced. A text fails the base rule with fewer than 50 words or with
    over half of its words in three-word runs found twice or more. It is also
    rejected when too many of its characters lie in longer repeated runs or
    repeated lines. Empty and null texts fail the base rule.
    """
    found = F.col("_found")
    base_failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
    repetitive = found["dup_line_chars"] > LINE_LIMIT * found["word_chars"]
    for n, limit in RUN_LIMITS.items():
        repetitive = repetitive | (found[f"run_chars_{n}"] > limit * found["word_chars"])
    judged = found.withField("base_failed", base_failed).withField("kept", ~base_failed & ~repetitive)
    return docs.withColumn("_found", repetition("text")).withColumn("quality", judged).drop("_found")


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, unchanged."""
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    return judge_quality(rows).where("quality.kept").select("row.*")
