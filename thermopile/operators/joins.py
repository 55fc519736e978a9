"""Joins whose strategy follows a measured size.

A side is broadcast only after its row count has been checked against a
limit; beyond the limit the join stays a shuffle join, which adaptive
execution can still split when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopile.session import new_work_path

# Limits up to which a dimension-like side is broadcast to every task: its
# rows, and the bytes of its rows written as JSON text (a measure of their
# size that counts every value, strings at their real length).
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    This cuts the lineage of a small derived table so that checking its size
    and using it in a join do not compute it twice.
    """
    path = new_work_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def measured_bytes(df: DataFrame) -> int:
    """Total length in bytes of the rows of ``df`` written as JSON text."""
    size = df.select(F.octet_length(F.to_json(F.struct(*df.columns))).alias("_b")).agg(F.sum("_b"))
    return int(size.collect()[0][0] or 0)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    Rows are counted first; the bytes are measured only for a side within
    the row limit, so the measurement itself stays small.
    """
    if df.count() > max_rows or measured_bytes(df) > max_bytes:
        return df
    return F.broadcast(df)
