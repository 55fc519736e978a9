"""For each file of lines, the other file that shares the most lines with it.

Every file is compared with every other, 64 by 64. Which files hold a line is
a few 64-bit masks, and lines held by the same files are counted together, so
a file delivered twice costs one row and not one for each of its lines. The
masks of two blocks of files then give all their common counts as one matrix
product, and only the best partner of each file leaves it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopile.operators.joins import broadcast_if_small
from thermopile.operators.ranges import number_rows

BLOCK = 64


def _members(masks: pd.Series) -> np.ndarray:
    """One column for each file of a block: 1 where the mask holds it."""
    return ((masks.to_numpy()[:, None] >> np.arange(BLOCK)) & 1).astype(np.float64)


def _common_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Matrices of common lines for each pair of blocks, from rows sorted by pair."""
    current, counts = None, np.zeros((BLOCK, BLOCK))

    def finished() -> pd.DataFrame:
        return pd.DataFrame({"left": [current[0]], "right": [current[1]], "counts": [counts.astype(np.int64).tobytes()]})

    for batch in batches:
        for pair, rows in batch.groupby(["left", "right"]):
            if current is not None and pair != current:
                yield finished()
                counts = np.zeros((BLOCK, BLOCK))
            current = pair
            counts = counts + _members(rows["left_files"]).T @ (_members(rows["right_files"]) * rows["n"].to_numpy()[:, None])
    if current is not None:
        yield finished()


def _best_partners(parts: pd.DataFrame) -> pd.DataFrame:
    """For each file of two blocks, the first file of the other block that shares the most lines."""
    left, right = int(parts["left"].iloc[0]), int(parts["right"].iloc[0])
    counts = sum(np.frombuffer(part, np.int64) for part in parts["counts"]).reshape(BLOCK, BLOCK)
    if left == right:
        np.fill_diagonal(counts, 0)
    found = []
    for own, other, shared in ((left, right, counts), (right, left, counts.T)):
        best = shared.argmax(axis=1)
        found.append(pd.DataFrame({"file": own * BLOCK + np.arange(BLOCK), "other": other * BLOCK + best,
                                   "shared": shared.max(axis=1)}))
    return pd.concat(found).query("shared > 0")


def most_similar_files(lines: DataFrame) -> DataFrame:
    """Per ``file_name``: its ``lines``, the ``other_file`` that shares most of them, their number and share.

    A line is shared where both files have the same text at the same
    ``line_no``; copies of a row count once. On a tie, the first name in byte
    order is taken. A file that shares nothing has a null ``other_file``.
    ``file_name`` and ``line_no`` must be filled.
    """
    sizes = lines.groupBy("file_name").agg(F.count_distinct("line_no").alias("lines"))
    files = number_rows(sizes, [F.col("file_name")]).withColumnRenamed("position", "file")
    block = F.floor(F.col("file") / BLOCK).alias("block")
    mask = F.bit_or(F.expr(f"shiftleft(1L, CAST(file % {BLOCK} AS INT))")).alias("files")
    held = (lines.join(broadcast_if_small(files.select("file_name", "file")), "file_name")
            .groupBy("line_no", "line", block).agg(mask))
    holders = (held.groupBy("line_no", "line").agg(F.sort_array(F.collect_list(F.struct("block", "files"))).alias("holders"))
               .where((F.size("holders") > 1) | (F.bit_count(F.col("holders")[0]["files"]) > 1))
               .groupBy("holders").agg(F.count(F.lit(1)).alias("n")))
    partners = F.filter("holders", lambda x: x["block"] >= F.col("own.block"))
    pairs = (holders.withColumn("own", F.explode("holders")).withColumn("met", F.explode(partners))
             .groupBy(F.col("own.block").alias("left"), F.col("met.block").alias("right"),
                      F.col("own.files").alias("left_files"), F.col("met.files").alias("right_files"))
             .agg(F.sum("n").alias("n")))
    # The masks take part in the order, so that a pair of blocks with many rows spreads over tasks.
    order = ["left", "right", "left_files", "right_files"]
    counts = (pairs.repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInPandas(_common_counts, "left BIGINT, right BIGINT, counts BINARY"))
    best = (counts.groupBy("left", "right").applyInPandas(_best_partners, "file BIGINT, other BIGINT, shared BIGINT")
            .groupBy("file").agg(F.min_by(F.struct("other", "shared"), F.struct(-F.col("shared"), "other")).alias("best"))
            .select("file", "best.*"))
    names = files.select(F.col("file").alias("other"), F.col("file_name").alias("other_file"))
    shared = F.coalesce("shared", F.lit(0))
    return (files.join(best, "file", "left").join(names, "other", "left")
            .select("file_name", "lines", "other_file", shared.alias("shared"), (shared / F.col("lines")).alias("share")))
