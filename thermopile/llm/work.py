"""Stored intermediate tables and global row positions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from thermopile.session import new_work_path


BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Rows that Python functions get at once. Texts are long: Spark's default of
# 10,000 rows takes tens of MB on either side, in each running task.
BATCH_ROWS = 2000
# Vectored reads of Parquet pass whole column chunks through buffers outside the
# heap, and every reading thread keeps its largest one.
VECTORED_SETTING = "parquet.hadoop.vectored.io.enabled"


class Workspace:
    """Tables that one run of a job stores below the shared checkpoint folder.

    A stored table cuts the lineage, so a lost executor costs at most the
    stage that was running. ``drop`` deletes a table this run has stored.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_work_path(spark, job)
        self.count = 0
        self.paths: dict[int, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new folder and return the stored table."""
        self.count += 1
        path = f"{self.root}/{self.count:04d}"
        conf = self.spark.conf
        usual, vectored = conf.get(BATCH_SETTING), conf.get(VECTORED_SETTING, None)
        conf.set(BATCH_SETTING, str(BATCH_ROWS if int(usual) <= 0 else min(BATCH_ROWS, int(usual))))
        try:
            if vectored is None:
                conf.set(VECTORED_SETTING, "false")
            df.write.parquet(path)
        finally:
            conf.set(BATCH_SETTING, usual)
            if vectored is None:
                conf.unset(VECTORED_SETTING)
        # Spark deletes the shuffle files of finished jobs once the driver has collected their plans.
        self.spark.sparkContext._jvm.System.gc()
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(stored)] = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Delete a table that ``store`` of this workspace returned."""
        path = self.paths.pop(id(stored), None)
        if path is not None:
            self._delete(path)

    def _delete(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        target.getFileSystem(conf).delete(target, True)

    def finish(self, df: DataFrame) -> DataFrame:
        """Store the result of the run and delete all its other tables."""
        others = dict(self.paths)
        stored = self.store(df)
        for path in others.values():
            self._delete(path)
            self.paths = {key: kept for key, kept in self.paths.items() if kept != path}
        return stored


def lay_out(work: Workspace, df: DataFrame, *order: Column, sums: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` sorted by ``order`` and number its rows.

    Adds ``position``, gapless from 0 over the whole table, and for each
    column in ``sums`` a column ``<name>_before``: its total over all earlier
    rows. Rows are sorted and summed in range partitions; only one row of
    totals for each partition meets in one place. End ``order`` in a unique
    key if reruns must agree.
    """
    amounts = ["position", *(f"{name}_before" for name in sums)]

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        so_far = [0] * len(amounts)
        for batch in batches:
            steps = [np.ones(batch.num_rows, np.int64)]
            steps += [batch.column(name).fill_null(0).to_numpy(zero_copy_only=False) for name in sums]
            before = []
            for k, step in enumerate(steps):
                ends = so_far[k] + np.cumsum(step)
                before.append(pa.array(ends - step, pa.int64()))
                so_far[k] = int(ends[-1]) if len(ends) else so_far[k]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(batch.num_rows, part, np.int32)), *before],
                [*batch.schema.names, "_part", *amounts])

    schema = StructType([*df.schema.fields, StructField("_part", IntegerType())])
    for name in amounts:
        schema = schema.add(name, "long")
    laid = work.store(df.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(numbered, schema))
    totals = laid.groupBy("_part").agg(F.count("*").alias("position"),
                                       *(F.sum(name).alias(f"{name}_before") for name in sums))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_part", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}")
                                      for name in amounts))
    return (laid.join(F.broadcast(starts), "_part")
            .select(*df.columns, *((F.col(name) + F.col(f"_{name}")).alias(name) for name in amounts)))
