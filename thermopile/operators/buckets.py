"""Dealing rows to tasks by the bucket that they will be stored in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_to_buckets(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Shuffle ``df`` so that storing it in ``buckets`` by ``key`` writes few files.

    All rows of a bucket go to one task, which writes one file, whatever the
    number of tasks before. A key with more rows than an average bucket, of
    which there are fewer than ``buckets``, is split into as many shares as it
    would fill buckets. So no task writes much more than its part, and there
    are at most three files to a bucket on average.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    average = max((counts.agg(F.sum("_rows")).first()[0] or 0) / buckets, 1)
    hot = counts.where(F.col("_rows") > average).select(
        F.col(key).alias("_key"), F.ceil(F.col("_rows") / average).alias("_shares"))
    marked = df.join(F.broadcast(hot), F.col(key).eqNullSafe(F.col("_key")), "left")
    share = F.pmod(F.monotonically_increasing_id(), F.coalesce("_shares", F.lit(1)))
    # Stored buckets use the same hash.
    dealt = marked.withColumn("_bucket", F.pmod(F.hash(key), F.lit(buckets))).withColumn("_share", share)
    return dealt.repartition(2 * buckets, "_bucket", "_share").select(df.columns)
