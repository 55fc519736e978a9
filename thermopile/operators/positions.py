"""Dense positions in a global order, without sorting everything in one task.

A global ``row_number`` over a whole table runs in a single task. Here the
order is (file, line): rows are first counted per file (one small row per
file), file start offsets come from a running sum over those counts, and only
files that start before the requested limit are numbered, each within
itself. ``row_number() <= limit`` per file lets Spark cut every file to the
limit inside each task before anything is exchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def leading_files(lines: DataFrame, readings_of: Callable[[DataFrame], DataFrame], limit: int,
                  group: str = "file_name") -> DataFrame:
    """The lines of the files that hold the first ``limit`` readings, by file name.

    Counting the lines of each file reads only its name. The first files with
    ``limit`` lines are parsed; while they hold too few readings, the next
    ones are. The result filters by name, which Spark pushes into the scan, so
    the other files are never parsed. ``readings_of`` turns lines into
    readings with the column ``group``.
    """
    name = F.col(group)
    ahead, missing, files = lines.where(name.isNotNull()), limit, 16
    while missing > 0:
        sizes = ahead.groupBy(group).count().orderBy(group).limit(files).collect()
        reached, last = 0, None
        for last, count in sizes:
            reached += count
            if reached >= missing:
                break
        if reached < missing and len(sizes) < files:
            return lines
        if reached >= missing:
            missing -= readings_of(ahead.where(name <= last)).count()
            if missing <= 0:
                return lines.where(name <= last)
            ahead = ahead.where(name > last)
        else:
            files *= 8
    return lines.limit(0)


def first_positions(df: DataFrame, limit: int, group: str = "file_name",
                    order: str = "line_no") -> DataFrame:
    """Rows whose 1-based position in (group, order) order is at most ``limit``.

    Adds ``pos`` (bigint). ``order`` must be unique within ``group``; rows
    with a null ``group`` have no position. The per-group counts and the
    numbered rows read the same filtered input, so Spark computes it once and
    reuses its exchange.
    """
    df = df.where(F.col(group).isNotNull())
    per_group = df.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy(F.col(group)).rowsBetween(Window.unboundedPreceding, -1)
    starts = (per_group
              .withColumn("_start", F.coalesce(F.sum("_rows").over(running), F.lit(0)))
              .where(F.col("_start") < limit)
              .select(group, "_start"))
    within = Window.partitionBy(group).orderBy(F.col(order))
    return (df.join(starts, group)
            .withColumn("_rn", F.row_number().over(within))
            .where(F.col("_rn") <= limit)
            .withColumn("pos", (F.col("_start") + F.col("_rn")).cast("bigint"))
            .where(F.col("pos") <= limit)
            .drop("_start", "_rn"))
