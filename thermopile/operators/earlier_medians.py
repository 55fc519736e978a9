"""The median of everything before each day, exact and for groups of any size.

A running median cannot be merged from daily medians, and gathering a group to
sort it would tie the job to the size of its largest group. So values are
sorted once in ranges and cut into blocks. Counts for each block and day tell
in which block the median of each day lies, and only there is it looked up.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermopile.operators.ranges import number_rows

BLOCK_ROWS = 1 << 18


def ranked_values(values: np.ndarray, weights: np.ndarray, ends: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """For each query, the value of rank ``ranks`` (from 1) among the first ``ends`` values.

    A value counts ``weights`` times. All queries descend together through the
    bits of the sorted places: at each bit, the values with a zero move ahead
    of those with a one, and a query follows the side that holds its rank.
    """
    distinct, places = np.unique(values, return_inverse=True)
    starts, found = np.zeros_like(ends), np.zeros_like(ends)
    for bit in reversed(range(int(len(distinct) - 1).bit_length())):
        upper = (places >> bit) & 1
        lower_rows = np.concatenate(([0], np.cumsum(1 - upper)))
        lower_weight = np.concatenate(([0], np.cumsum(weights * (1 - upper))))
        below = lower_weight[ends] - lower_weight[starts]
        goes_up = ranks > below
        ranks = ranks - np.where(goes_up, below, 0)
        found = found + (goes_up.astype(np.int64) << bit)
        starts, ends = (np.where(goes_up, lower_rows[-1] + at - lower_rows[at], lower_rows[at]) for at in (starts, ends))
        order = np.argsort(upper, kind="stable")
        places, weights = places[order], weights[order]
    return distinct[found]


def _look_up(block: pd.DataFrame) -> pd.DataFrame:
    """The value for each asked day and rank; rows of rank 0 are the values of the block."""
    held, asked = block[block["rank"] == 0].sort_values("day"), block[block["rank"] > 0]
    if len(asked):
        ends = np.searchsorted(held["day"].to_numpy(), asked["day"].to_numpy())
        asked = asked.assign(value=ranked_values(held["value"].to_numpy(), held["n"].to_numpy(), ends, asked["rank"].to_numpy()))
    return asked


def medians_of_earlier_days(df: DataFrame, keys: Sequence[str], day: str, value: str,
                            block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each group and day with rows: ``earlier_n`` and ``earlier_median`` of all its earlier days.

    ``keys``, ``day`` (a date) and ``value`` (a whole number) must be filled.
    The median of an even count is the mean of the two middle values; a
    group's first day has 0 rows before it and a null median.
    """
    keys = list(keys)
    since = F.datediff(F.col(day), F.lit("1970-01-01").cast("date")).cast("bigint")
    tallies = (df.groupBy(*keys, since.alias("day"), F.col(value).cast("bigint").alias("value"))
               .agg(F.count(F.lit(1)).alias("n")))
    sorted_rows = number_rows(tallies, [F.col(c) for c in [*keys, "value", "day"]])
    held = sorted_rows.withColumn("block", F.floor(F.col("position") / block_rows)).drop("position")
    counts = held.groupBy(*keys, "block", "day").agg(F.sum("n").alias("n"))

    # How many values of earlier days each block holds, for each day of the group.
    days = counts.groupBy(*keys, "day").agg(F.sum("n").alias("of_day"))
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*keys, "day", F.coalesce(F.sum("of_day").over(before), F.lit(0)).alias("earlier_n"))
    grid = days.join(counts.select(*keys, "block").distinct(), keys).join(counts, [*keys, "block", "day"], "left")
    in_block = Window.partitionBy(*keys, "block").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    blocks_upto = Window.partitionBy(*keys, "day").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    grid = (grid.withColumn("here", F.coalesce(F.sum("n").over(in_block), F.lit(0)))
            .withColumn("below", F.sum("here").over(blocks_upto) - F.col("here")))

    middle = F.array(F.floor((F.col("earlier_n") + 1) / 2), F.floor(F.col("earlier_n") / 2) + 1)
    asked = (grid.where(F.col("earlier_n") > 0).withColumn("value", F.lit(0)).withColumn("n", F.lit(0))
             .withColumn("rank", F.explode(middle)).withColumn("rank", F.col("rank") - F.col("below"))
             .where(F.col("rank").between(1, F.col("here")))
             .select(*keys, "value", "day", "n", "block", "rank"))
    blocks = held.withColumn("rank", F.lit(0).cast("bigint")).unionByName(asked)
    found = (blocks.groupBy(*keys, "block").applyInPandas(_look_up, blocks.schema)
             .groupBy(*keys, "day").agg(F.avg("value").alias("earlier_median")))
    return days.join(found, [*keys, "day"], "left").select(
        *keys, F.date_from_unix_date(F.col("day").cast("int")).alias(day), "earlier_n", "earlier_median")
