"""Per-key temperature summaries.

All summaries here are single ``groupBy().agg()`` calls over built-in
aggregate functions. Spark plans them as a partial aggregate in every input
task, one hash exchange on the key and a final aggregate, so a hot key that
holds a large share of all readings is reduced to one row per task before
anything is shuffled. No salting is needed for these algebraic aggregates.

NaN readings are treated as missing and null readings are skipped; a null key
is a group of its own, as in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermopile.functions.values import nan_to_null
from thermopile.operators.ranges import number_rows


def _clean(value: str) -> Column:
    return nan_to_null(F.col(value))


def summary_columns(value: str = "temp", with_counts: bool = False) -> list[Column]:
    """The aggregate columns high, low, avg (and n, n_valid) of ``value``."""
    v = _clean(value)
    cols = [F.max(v).alias("high"), F.min(v).alias("low"), F.avg(v).alias("avg")]
    if with_counts:
        cols += [F.count(F.lit(1)).alias("n"), F.count(v).alias("n_valid")]
    return cols


def city_summary(df: DataFrame, keys: Sequence[str] = ("city",), value: str = "temp",
                 with_counts: bool = False) -> DataFrame:
    """Maximum, minimum and mean of ``value`` per key (optionally with counts)."""
    return df.groupBy(*keys).agg(*summary_columns(value, with_counts))


def exact_decimal_summary(df: DataFrame, keys: Sequence[str] = ("city",),
                          value: str = "temp", decimals: int = 1) -> DataFrame:
    """Summary whose mean is computed from an exact integer sum.

    Each value is scaled by ``10**decimals`` and rounded to an integer, so the
    sum is exact and independent of the order in which partitions are added.
    """
    v = _clean(value)
    scale = 10 ** decimals
    scaled = F.round(v * F.lit(scale)).cast("bigint")
    return (df.groupBy(*keys)
            .agg(F.max(v).alias("high"), F.min(v).alias("low"),
                 F.sum(scaled).alias("_s"), F.count(F.lit(1)).alias("n"),
                 F.count(v).alias("n_valid"))
            .select(*keys, "high", "low",
                    F.try_divide(F.col("_s").cast("double"),
                                 F.col("n_valid") * F.lit(float(scale))).alias("avg"),
                    "n", "n_valid"))


def total_min_max(df: DataFrame, keys: Sequence[str] = ("city",), value: str = "temp") -> DataFrame:
    """Sum, minimum and maximum per key; the sum is called ``total``, never a mean."""
    v = _clean(value)
    return df.groupBy(*keys).agg(F.sum(v).alias("total"), F.min(v).alias("low"),
                                 F.max(v).alias("high"))


def row_counts(df: DataFrame, keys: Sequence[str] = ("city",)) -> DataFrame:
    """Number of rows per key, rows with missing values included."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def spread_stats(df: DataFrame, keys: Sequence[str] = ("city",), value: str = "temp") -> DataFrame:
    """Sample standard deviation and range per key."""
    v = _clean(value)
    return df.groupBy(*keys).agg(
        F.count(v).alias("n_valid"),
        F.stddev_samp(v).alias("_sd"),
        (F.max(v) - F.min(v)).alias("temp_range"),
    ).select(*keys, "n_valid",
             F.when(F.col("n_valid") >= 2, F.col("_sd")).alias("sd"),
             "temp_range")


def quartile_summary(df: DataFrame, keys: Sequence[str] = ("city",), value: str = "temp") -> DataFrame:
    """Minimum, exact quartiles (linear interpolation), mean, maximum and count.

    Readings are first counted per (key, value) in a hash aggregate with a
    partial aggregate in every scan task, so a group holding a large share of
    all rows reaches the exchange as one row per distinct value. The
    quartiles are then ``percentile`` weighted by those counts, whose state
    per group is a map of distinct values, small for readings with one
    decimal.
    """
    v = _clean(value)
    counted = (df.groupBy(*keys, v.alias("_v"))
               .agg(F.count(F.lit(1)).alias("_w")))
    valid_w = F.when(F.col("_v").isNotNull(), F.col("_w"))
    n_valid = F.sum(valid_w)
    return (counted.groupBy(*keys)
            .agg(F.min("_v").alias("low"),
                 F.percentile(F.col("_v"), [0.25, 0.5, 0.75], valid_w).alias("_q"),
                 F.try_divide(F.sum(F.col("_v") * F.col("_w")), n_valid).alias("avg"),
                 F.max("_v").alias("high"),
                 F.coalesce(n_valid, F.lit(0)).alias("n_valid"))
            .select(*keys, "low", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    "avg", F.col("_q")[2].alias("q3"), "high", "n_valid"))


def share_of_rows(df: DataFrame, keys: Sequence[str] = ("city",)) -> DataFrame:
    """Rows per key and their share of all rows.

    The total is a window over the already aggregated rows (one per key), so
    it runs on the small aggregate, never on the readings themselves.
    """
    counts = row_counts(df, keys)
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(1))))


def sorted_summary(df: DataFrame, key: str = "city", value: str = "temp") -> DataFrame:
    """City summary with ``pos``, the 1-based position in byte order, null last.

    The order runs over the aggregate (one row per key), in sorted ranges of
    keys, so no task has to hold all keys.
    """
    summary = number_rows(city_summary(df, (key,), value), [F.col(key).asc_nulls_last()])
    return summary.select((F.col("position") + 1).alias("pos"), key, "high", "low", "avg")


def histogram(df: DataFrame, key: str = "city", value: str = "temp", width: float = 5.0) -> DataFrame:
    """Readings per key and fixed-width bin; ``bin_low`` is the bin's lower edge."""
    v = _clean(value)
    bin_low = (F.floor(v / F.lit(width)) * F.lit(width)).cast("double")
    return (df.where(F.col(key).isNotNull() & v.isNotNull())
            .groupBy(key, bin_low.alias("bin_low"))
            .agg(F.count(F.lit(1)).alias("n")))


def top_values_per_key(df: DataFrame, key: str = "city", value: str = "temp", k: int = 3) -> DataFrame:
    """The ``k`` highest distinct values of each key, with how often each occurs.

    Readings are first reduced to one row per (key, value) by a partial
    aggregate; the ranking window then sees only distinct values, whose number
    per key is bounded by the value resolution, not by the number of readings.
    """
    v = _clean(value)
    counts = (df.where(v.isNotNull())
              .groupBy(key, v.alias(value))
              .agg(F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy(key).orderBy(F.col(value).desc())
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select(key, F.col("rank").cast("int").alias("rank"), value, "n"))


def top_keys_by_rows(df: DataFrame, key: str = "city", k: int = 10) -> DataFrame:
    """The ``k`` keys with the most rows; ties go to the smaller key in byte order."""
    counts = row_counts(df.where(F.col(key).isNotNull()), (key,))
    ranked = counts.orderBy(F.col("n").desc(), F.col(key).asc()).limit(k)
    order = Window.orderBy(F.col("n").desc(), F.col(key).asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), key, "n")


def chunk_coverage(df: DataFrame, chunk: str = "chunk", key: str = "city",
                   value: str = "temp") -> DataFrame:
    """Per chunk: rows, valid values, rows without a key and distinct keys."""
    v = _clean(value)
    return df.groupBy(chunk).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("valid"),
        F.count(F.when(F.col(key).isNull(), 1)).alias("null_city"),
        F.count_distinct(F.col(key)).alias("cities"),
    )
