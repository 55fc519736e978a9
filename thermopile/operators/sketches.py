"""Approximate and resampling statistics that stay bounded on huge groups.

- Quantiles use ``percentile_approx``: a mergeable quantile sketch per group
  whose size depends on the accuracy, not on the group's size.
- Distinct counts use ``approx_count_distinct`` (HyperLogLog++).
- The bootstrap runs on distinct (group, value) rows with multiplicities, so
  its work grows with distinct values times resamples, never with the
  number of readings in a group.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopile.functions.values import nan_to_null


# The 97.5% point of the standard normal distribution.
Z_975 = 1.959963984540054
# Counts held at a time while resamples are drawn, whatever their number.
BLOCK_CELLS = 1 << 21


def approx_quartiles(df: DataFrame, key: str = "city", value: str = "temp",
                     accuracy: int = 10000) -> DataFrame:
    """Approximate q1, median, q3 per key (rank error about 1/accuracy), exact n_valid."""
    v = nan_to_null(F.col(value))
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (df.groupBy(key).agg(q.alias("_q"), F.count(v).alias("n_valid"))
            .select(key, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"), "n_valid"))


def approx_distinct_per(df: DataFrame, group: str = "chunk", value: str = "city",
                        rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values per group, with the exact row count."""
    return df.groupBy(group).agg(
        F.approx_count_distinct(value, rsd).alias("approx_cities"),
        F.count(F.lit(1)).alias("rows"))


def heavy_hitters(df: DataFrame, key: str = "city", share: float = 0.05) -> DataFrame:
    """Keys that hold at least ``share`` of all rows, with their row counts.

    Rows are counted per key in each scan task first, so exact counts cost no
    more than a sketch would: one small row per task and key is shuffled.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("approx_n"))
    total = counts.agg(F.sum("approx_n")).scalar()
    return counts.where(F.col(key).isNotNull() & (F.col("approx_n") >= F.lit(share) * total))


def _bootstrap_group(key: str, resamples: int, seed: int):
    def run(values: pd.DataFrame) -> pd.DataFrame:
        values = values.sort_values("_v", kind="mergesort")
        v = values["_v"].to_numpy(dtype="float64")
        c = values["_c"].to_numpy(dtype="int64")
        m = int(c.sum())
        name = values[key].iloc[0]
        digest = hashlib.sha256(repr(name).encode("utf-8")).digest()
        rng = np.random.default_rng([seed, int.from_bytes(digest[:8], "little")])
        block = max(1, BLOCK_CELLS // len(v))
        means = np.concatenate([rng.multinomial(m, c / m, size=min(block, resamples - at)) @ v / m
                                for at in range(0, resamples, block)])
        mean = float((c * v).sum() / m)
        # Exact mean and spread of the bootstrap distribution of the mean.
        sd = float(np.sqrt((c * (v - mean) ** 2).sum() / m) / np.sqrt(m))
        spread = means.std(ddof=0)
        g = 0.0 if spread == 0 else float(((means - means.mean()) ** 3).mean() / spread ** 3)
        shift = (Z_975 * Z_975 - 1.0) * g / 6.0
        return pd.DataFrame({key: [name], "avg": [mean],
                             "lower": [mean + sd * (-Z_975 + shift)],
                             "upper": [mean + sd * (Z_975 + shift)], "n_valid": [m]})
    return run


def bootstrap_mean_interval(df: DataFrame, key: str = "city", value: str = "temp",
                            resamples: int = 1000, seed: int = 0, min_values: int = 30) -> DataFrame:
    """Bootstrap 95% interval of the mean per key (keys with at least ``min_values`` values).

    Readings are reduced to distinct (key, value) rows with multiplicities
    before anything is grouped, so a group carries one row per distinct value
    (bounded by the value resolution), never its readings. Each group then
    draws its ``resamples`` resamples of m values with replacement as
    multinomial counts over its distinct values, seeded by (seed, key) so the
    result does not depend on partitioning.

    The 2.5% and 97.5% points of the resample means are estimated by a
    Cornish-Fisher expansion: the bootstrap distribution's mean and standard
    deviation are known exactly (the sample mean, and the population standard
    deviation over sqrt(m)), and its skewness is measured on the resample
    means. This keeps the skew of the bootstrap distribution while leaving
    Monte-Carlo noise only in the skewness term.
    """
    v = nan_to_null(F.col(value))
    clean = df.select(key, v.alias("_v")).where(F.col("_v").isNotNull())
    distinct = clean.groupBy(key, "_v").agg(F.count(F.lit(1)).alias("_c"))
    sizes = (distinct.groupBy(key).agg(F.sum("_c").alias("_m"))
             .where(F.col("_m") >= min_values).withColumnRenamed(key, "_kk"))
    kept = distinct.join(sizes, F.col(key).eqNullSafe(F.col("_kk")), "left_semi")
    schema = f"{key} string, avg double, lower double, upper double, n_valid long"
    return kept.groupBy(key).applyInPandas(_bootstrap_group(key, resamples, seed), schema)
