"""Mergeable partial summaries: build per chunk, pick current versions, merge.

A partial holds, per (chunk, city): high, low, avg of the non-missing values,
their sum ``total`` (when built here), ``n`` rows and ``n_valid`` non-missing
values. Merging takes the maximum of highs, the minimum of lows and the mean
weighted by ``n_valid``, which equals the direct summary of the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermopile.functions.text import chunk_number
from thermopile.functions.values import nan_to_null
from thermopile.sources.lines import valid_readings

KEY = ["chunk", "city"]


def chunk_partials(readings: DataFrame, chunk: str = "chunk", key: str = "city",
                   value: str = "temp") -> DataFrame:
    """One mergeable partial per (chunk, city) of the readings."""
    v = nan_to_null(F.col(value))
    return readings.groupBy(chunk, key).agg(
        F.max(v).alias("high"), F.min(v).alias("low"), F.avg(v).alias("avg"),
        F.sum(v).alias("total"), F.count(F.lit(1)).alias("n"), F.count(v).alias("n_valid"))


def current_partials(partials: DataFrame, version: str = "computed_at") -> DataFrame:
    """Rows of the latest version of every (chunk, city), null city included.

    Rows of one version are copies of each other, so one aggregate, reduced
    in each scan task, picks the row.
    """
    latest = partials.groupBy(*KEY).agg(F.max_by(F.struct(*partials.columns), version).alias("_row"))
    return latest.select("_row.*")


def merge_columns() -> list[Column]:
    """Aggregates that merge partials into one summary per group."""
    weighted = F.when(F.col("n_valid") > 0, F.col("avg") * F.col("n_valid"))
    weight = F.when(F.col("n_valid") > 0, F.col("n_valid"))
    return [
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.try_divide(F.sum(weighted), F.sum(weight)).alias("avg"),
        F.sum("n").alias("n"),
        F.sum("n_valid").alias("n_valid"),
    ]


def merge_partials(partials: DataFrame, key: str = "city") -> DataFrame:
    """Merge partials into one summary per key; means are weighted by ``n_valid``."""
    return partials.groupBy(key).agg(*merge_columns())


def with_key_totals(partials: DataFrame, key: str = "city") -> DataFrame:
    """Every partial annotated with its key's merged high, low and weighted mean.

    The merged values are an aggregate (one row per key) joined back
    null-safely, instead of a window that would put every partial of a hot key
    into one task.
    """
    totals = (partials.groupBy(key).agg(*merge_columns()[:3])
              .select(F.col(key).alias("_key"), F.col("high").alias("city_high"),
                      F.col("low").alias("city_low"), F.col("avg").alias("city_avg")))
    return (partials.join(totals, partials[key].eqNullSafe(totals["_key"]), "left")
            .drop("_key"))


def version_audit(partials: DataFrame, version: str = "computed_at") -> DataFrame:
    """(chunk, city) keys with two or more distinct rows, with their version span."""
    return (partials.distinct().groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min(version).alias("first_computed_at"),
                 F.max(version).alias("latest_computed_at"))
            .where(F.col("versions") >= 2))


def partials_of_files(lines: DataFrame) -> DataFrame:
    """Partial summaries of the valid lines of numbered chunk files.

    ``computed_at`` is the latest arrival of any file of the chunk. Several
    files with the same number are one chunk; files without a number are left
    out.
    """
    numbered = lines.withColumn("chunk", chunk_number(F.col("file_name"))).where(F.col("chunk").isNotNull())
    arrivals = numbered.groupBy("chunk").agg(F.max("file_time").alias("computed_at"))
    readings = valid_readings(numbered).withColumn("chunk", chunk_number(F.col("file_name")))
    return chunk_partials(readings).drop("total").join(arrivals, "chunk")


def archive_partials(archive: DataFrame, new: DataFrame, version: str = "computed_at") -> DataFrame:
    """The latest row of each (chunk, city) of both tables; ``new`` wins ties."""
    both = archive.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
    latest = both.groupBy(*KEY).agg(F.max_by(F.struct(*archive.columns), F.struct(version, "_new")).alias("_row"))
    return latest.select("_row.*")
