"""A stored table that keeps the latest version of each key, updated in batches.

Rows are stored in parts by a hash of their key, and a batch rewrites only the
parts that hold its keys. The new parts are first written beside the table;
once they are complete, they replace the old ones, and a marker with a digest
of the batch commits it. If a run stops in between, the next one repeats the
replacement, so no row is lost. A batch whose rows were applied before is
skipped; one that has grown since is applied. So replaying a batch leaves the
table unchanged, a stopped feed resumes where it stopped, and new rows always
arrive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermopile.session import list_names, write_marker

DATA, PENDING, COMMITS = "data", "_pending", "_commits"
READY = "_ready-"
PART = "_part"
PARTS = 32


def content_digest(rows: DataFrame) -> str:
    """A short name for the rows of a table, whatever their order."""
    hashed = rows.select(F.xxhash64(*rows.columns).cast("decimal(38,0)").alias("h"), F.hash(*rows.columns).alias("g"))
    count, total, other = hashed.agg(F.count("*"), F.sum("h"), F.sum("g")).first()
    return hashlib.md5(f"{count} {total} {other}".encode()).hexdigest()


def _commits(spark: SparkSession, table_path: str) -> set[str]:
    return {name for name in list_names(spark, f"{table_path}/{COMMITS}") if not name.startswith(".")}


def _read_parts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    schema = StructType([*schema.fields]).add(PART, "integer")
    if not list_names(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _replace_parts(spark: SparkSession, table_path: str, schema: StructType) -> None:
    """Put the complete parts that wait beside the table in place of the old ones."""
    pending = f"{table_path}/{PENDING}"
    for name in list_names(spark, pending):
        batch = name.removeprefix(READY)
        if name.startswith(READY) and batch not in _commits(spark, table_path):
            (_read_parts(spark, pending, schema).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(PART).parquet(f"{table_path}/{DATA}"))
            write_marker(spark, f"{table_path}/{COMMITS}/{batch}")


def latest_per_key(rows: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Distinct rows of the latest ``version`` of each key (null keys compared as equal)."""
    distinct = rows.distinct()
    latest = distinct.groupBy(*key).agg(F.max(version).alias("_latest"))
    cond = [distinct[k].eqNullSafe(latest[k]) for k in key] + [
        distinct[version] == latest["_latest"]]
    return distinct.join(latest, cond, "left_semi")


def read_current(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The table as of its last complete batch (empty if there was none)."""
    _replace_parts(spark, table_path, schema)
    return _read_parts(spark, f"{table_path}/{DATA}", schema).drop(PART)


def apply_batch(spark: SparkSession, batch: DataFrame, table_path: str, key: Sequence[str], version: str) -> bool:
    """Merge ``batch`` into the table; False if the same rows were applied before."""
    schema = batch.schema
    _replace_parts(spark, table_path, schema)
    digest = content_digest(batch)
    if digest in _commits(spark, table_path):
        return False
    batch = batch.withColumn(PART, F.pmod(F.xxhash64(*key), F.lit(PARTS)).cast("int"))
    touched = [row[0] for row in batch.select(PART).distinct().collect()]
    current = _read_parts(spark, f"{table_path}/{DATA}", schema).where(F.col(PART).isin(touched))
    merged = latest_per_key(current.unionByName(batch), key, version)
    merged.repartition(PART).write.mode("overwrite").partitionBy(PART).parquet(f"{table_path}/{PENDING}")
    write_marker(spark, f"{table_path}/{PENDING}/{READY}{digest}")
    _replace_parts(spark, table_path, schema)
    return True
