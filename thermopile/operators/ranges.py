"""Row numbers, running totals and lookups along a global order, in range partitions.

Rows are sorted in ranges, each in a task of its own. Only one small row for
each range, with its totals, meets the others in one place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermopile.session import checkpoint_root


def _over_earlier_ranges(value: Column) -> Column:
    """An aggregate over the rows of all earlier ranges, of which there is one for each."""
    return value.over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))


def _in_ranges(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def number_rows(df: DataFrame, order: Sequence[Column], amount: str | None = None) -> DataFrame:
    """Add ``position``, gapless from 0 in ``order``, which should end in a unique column.

    With ``amount``, a column of whole numbers, also add ``before``: its total
    over all earlier rows.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            ends = total + np.cumsum(batch.column(amount).to_numpy())
            yield batch.append_column("_sum", pa.array(ends, pa.int64()))
            total = int(ends[-1]) if len(ends) else total

    sorted_rows = _in_ranges(df, order)
    if amount:
        sorted_rows = sorted_rows.mapInArrow(summed, StructType([*df.schema.fields]).add("_sum", "long"))
    else:
        sorted_rows = sorted_rows.withColumn("_sum", F.lit(0).cast("long"))
    # The upper bits of this number are the range, the lower 33 the row within it.
    place = F.monotonically_increasing_id()
    laid = sorted_rows.withColumn("_place", place).withColumn("_range", F.shiftright("_place", 33)).checkpoint()
    totals = laid.groupBy("_range").agg(F.count(F.lit(1)).alias("rows"), F.max("_sum").alias("sum"))
    earlier = lambda name: F.coalesce(_over_earlier_ranges(F.sum(name)), F.lit(0)).alias(f"_{name}_before")
    numbered = laid.join(F.broadcast(totals.select("_range", earlier("rows"), earlier("sum"))), "_range")
    position = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_rows_before")
    before = [(F.col("_sum") - F.col(amount) + F.col("_sum_before")).alias("before")] if amount else []
    return numbered.select(*df.columns, position.alias("position"), *before)


def look_up_before(marks: DataFrame, places: DataFrame) -> DataFrame:
    """For each row of ``places``, the last row of ``marks`` at or before it.

    Both have a double ``at``; ``marks`` also has a struct ``row``, whose
    fields are returned. The two tables are merged in sorted ranges, so the
    work follows their rows and not the distances between marks.
    """
    kind = marks.schema["row"].dataType
    merged = marks.select("at", "row", F.lit(False).alias("asks")).unionByName(
        places.select("at", F.lit(None).cast(kind).alias("row"), F.lit(True).alias("asks")))

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, last = TaskContext.get().partitionId(), None

        def result(rows: pa.Array, carried: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [rows, pa.array(np.full(len(rows), own)), pa.array(np.full(len(rows), carried))], ["row", "_range", "_carried"])

        for batch in batches:
            rows, asks = batch.column(1), batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            known = rows if last is None else pa.concat_arrays([last, rows])
            shift = len(known) - len(rows)
            latest = np.maximum.accumulate(np.where(asks, -1 if last is None else 0, np.arange(len(rows)) + shift))
            yield result(known.take(pa.array(latest[asks], mask=latest[asks] < 0)), False)
            if len(latest) and latest[-1] >= 0:
                last = known.take(pa.array(latest[-1:]))
        if last is not None:
            yield result(last, True)

    schema = StructType().add("row", kind).add("_range", "long").add("_carried", "boolean")
    found = _in_ranges(merged, [F.col("at"), F.col("asks")]).mapInArrow(filled, schema).checkpoint()
    # A range that begins with places takes the last mark of the ranges before it.
    ranges = found.groupBy("_range").agg(F.max(F.when(F.col("_carried"), F.col("row"))).alias("row"))
    before = ranges.select("_range", _over_earlier_ranges(F.last("row", ignorenulls=True)).alias("_before"))
    found = found.where(~F.col("_carried")).join(F.broadcast(before), "_range")
    return found.select(F.coalesce("row", "_before").alias("row")).select("row.*")
