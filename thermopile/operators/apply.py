"""User functions applied per partition, with results merged afterwards.

``mapInArrow`` hands each task its rows as Arrow record batches. Partition
boundaries are arbitrary, so a per-partition result is only a partial one and
must be merged by key afterwards, as partial summaries are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

PARTIAL_SCHEMA = "city string, high double, low double, total double, n long, n_valid long"


def _partition_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _batch_partials(pa.Table.from_batches([batch]))


def _batch_partials(table: pa.Table) -> list[pa.RecordBatch]:
    temp = table.column("temp")
    temp = pc.if_else(pc.is_nan(temp), pa.scalar(None, pa.float64()), temp)
    table = table.set_column(table.schema.get_field_index("temp"), "temp", temp)
    grouped = table.group_by("city", use_threads=False).aggregate([
        ("temp", "max"), ("temp", "min"), ("temp", "sum"),
        ("temp", "count", pc.CountOptions(mode="all")),
        ("temp", "count", pc.CountOptions(mode="only_valid"))])
    out = pa.table({
        "city": grouped.column("city"),
        "high": grouped.column("temp_max"),
        "low": grouped.column("temp_min"),
        "total": grouped.column("temp_sum"),
        "n": grouped.column(grouped.num_columns - 2).cast(pa.int64()),
        "n_valid": grouped.column(grouped.num_columns - 1).cast(pa.int64()),
    })
    return out.to_batches()


def partition_partials(readings: DataFrame) -> DataFrame:
    """Partial summaries per city of each Arrow batch, so a task holds one batch at a time."""
    return readings.select("city", "temp").mapInArrow(_partition_partials, PARTIAL_SCHEMA)
