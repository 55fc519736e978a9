"""An exactly-once log of mergeable rows written by a streaming query.

Each micro-batch writes its merged rows to the next of ``2 * EVERY`` places,
and a replayed batch replaces its own rows. Every ``EVERY`` batches, all rows
so far are merged into one of two summaries, from which readers and later
summaries start. A batch overwrites only what a summary of at least ``EVERY``
batches ago already holds. So a batch can fail and run again at any point, and
neither the log nor the work of a reader grows with the number of batches.

``merge`` takes and returns rows of the same columns, and merging merged rows
gives the same result as merging all rows at once. One log belongs to one
checkpoint of one query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopile.session import list_names

EVERY = 16
Merge = Callable[[DataFrame], DataFrame]


def _batch_place(batch_id: int) -> str:
    return f"batch-{batch_id % (2 * EVERY):02d}"


def _read(spark: SparkSession, output_dir: str, places: Iterable[str], schema: str) -> DataFrame:
    """The rows of those places that exist, each with its ``batch_id``."""
    present = set(list_names(spark, output_dir))
    paths = [f"{output_dir}/{place}" for place in places if place in present]
    schema = f"{schema}, batch_id BIGINT"
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _write(rows: DataFrame, batch_id: int, path: str) -> None:
    rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(path)


def _summarize(spark: SparkSession, output_dir: str, merge: Merge, schema: str, batch_id: int) -> None:
    """Merge the last summary and the ``EVERY`` batches since then into the other summary."""
    turn = batch_id // EVERY
    earlier = _read(spark, output_dir, [f"merged-{(turn - 1) % 2}"], schema)
    batches = _read(spark, output_dir, map(_batch_place, range(batch_id - EVERY, batch_id)), schema)
    rows = earlier.unionByName(batches.where(F.col("batch_id") >= batch_id - EVERY))
    _write(merge(rows.drop("batch_id")), batch_id - 1, f"{output_dir}/merged-{turn % 2}")


def batch_writer(output_dir: str, merge: Merge, schema: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each micro-batch to the log."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % EVERY == 0:
            _summarize(batch.sparkSession, output_dir, merge, schema, batch_id)
        _write(merge(batch), batch_id, f"{output_dir}/{_batch_place(batch_id)}")
    return write


def read_merged(spark: SparkSession, output_dir: str, merge: Merge, schema: str) -> DataFrame:
    """All rows of the log, merged."""
    summaries = _read(spark, output_dir, ["merged-0", "merged-1"], schema)
    upto = summaries.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    batches = _read(spark, output_dir, map(_batch_place, range(2 * EVERY)), schema)
    rows = summaries.where(F.col("batch_id") == upto).unionByName(batches.where(F.col("batch_id") > upto))
    return merge(rows.drop("batch_id"))
