"""Generating, resampling and repeating readings at any size.

Generated rows come from ``spark.range``, so they are created in parallel in
the tasks that use them, and every random choice is a hash of the row id (see
:mod:`thermopile.functions.draws`), so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopile.functions.draws import standard_normal, uniform
from thermopile.operators.joins import broadcast_if_small
from thermopile.operators.ranges import look_up_before, number_rows

def indexed_dimension(dim: DataFrame, order: list[str]) -> DataFrame:
    """A dimension with a dense 0-based ``idx`` in a fixed total order."""
    return number_rows(dim, [F.col(c).asc_nulls_first() for c in order]).withColumnRenamed("position", "idx")


def generate_from_dimension(spark: SparkSession, stations: DataFrame, n: int, sd: float,
                            seed: int, name_col: str = "City", mean_col: str = "Year",
                            partitions: int | None = None, keep_id: bool = False) -> DataFrame:
    """``n`` readings: a uniformly chosen station, temperature ~ Normal(mean, sd), one decimal.

    With ``keep_id``, readings are numbered from 0 in a column ``id``.
    """
    number = ["id"] if keep_id else []
    indexed = indexed_dimension(stations.select(name_col, mean_col), [name_col, mean_col])
    count = indexed.count()
    if count == 0 or n <= 0:
        return spark.createDataFrame([], "id BIGINT, city STRING, temp DOUBLE").select(*number, "city", "temp")
    pick = F.floor(uniform(seed, 1, F.col("id")) * F.lit(count)).cast("bigint")
    draws = spark.range(0, n, 1, partitions).select("id", pick.alias("idx"),
                                  standard_normal(seed, 2, F.col("id")).alias("z"))
    lookup = broadcast_if_small(indexed)
    return (draws.join(lookup, "idx")
            .select(*number, F.col(name_col).alias("city"),
                    F.bround(F.col(mean_col) + F.lit(float(sd)) * F.col("z"), 1).alias("temp")))


def repeat_rows(df: DataFrame, times: int) -> DataFrame:
    """Every row ``times`` times; a map-only step, nothing is shuffled."""
    if times <= 0:
        return df.limit(0)
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(times)))).drop("_copy")


def resample_rows(spark: SparkSession, df: DataFrame, n: int, seed: int,
                  columns: list[str], partitions: int | None = None) -> DataFrame:
    """Exactly ``n`` rows drawn uniformly with replacement from ``df``.

    Identical rows are interchangeable, so the table is reduced to distinct
    rows that know how often they occur. In a fixed order, their counts tile
    [0, N). Draw ``i`` falls on ``u_i * N`` and takes the row whose tile holds
    it; draws and tiles are merged in sorted ranges, so the work follows ``n``
    and the number of distinct rows.
    """
    distinct = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_count"))
    tiles = number_rows(distinct, [F.col(c).asc_nulls_first() for c in columns], "_count")
    total = tiles.agg(F.sum("_count")).first()[0] or 0
    if total == 0 or n <= 0:
        return df.limit(0).select(*columns)
    draws = spark.range(0, n, 1, partitions).select((uniform(seed, 1, F.col("id")) * F.lit(total)).alias("at"))
    return look_up_before(tiles.select(F.col("before").cast("double").alias("at"), F.struct(*columns).alias("row")), draws)
