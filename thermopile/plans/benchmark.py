"""Time several ways to compute the flagship summary, and check that they agree."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopile.operators.joins import stage
from thermopile.operators.partials import chunk_partials, merge_partials
from thermopile.plans import readings

METHODS = {
    "direct": readings.city_temperature_summary,
    "sql": readings.city_temperature_summary_sql,
    "partials": lambda spark, data_dir: merge_partials(chunk_partials(readings.observations(spark, data_dir))),
    "user_function": readings.partition_partial_summaries,
}
RELATIVE_TOLERANCE = 1.5e-8
DEGREES_TOLERANCE = 1e-9


def _agree(a: Column, b: Column) -> Column:
    allowed = F.greatest(F.lit(DEGREES_TOLERANCE), RELATIVE_TOLERANCE * F.greatest(F.abs(a), F.abs(b)))
    apart = F.abs(a - b)
    return a.eqNullSafe(b) | F.coalesce((apart <= allowed) & (apart < float("inf")), F.lit(False))


def same_summaries(a: DataFrame, b: DataFrame) -> bool:
    """Whether two summaries hold the same cities with the same high, low and mean, but for rounding."""
    a, b = (df.select("city", F.struct("high", "low", "avg").alias(side)) for df, side in ((a, "a"), (b, "b")))
    paired = a.join(b.withColumnRenamed("city", "_city"), F.col("city").eqNullSafe(F.col("_city")), "full")
    same = F.col("a").isNotNull() & F.col("b").isNotNull()
    for name in ("high", "low", "avg"):
        same = same & _agree(F.col(f"a.{name}"), F.col(f"b.{name}"))
    return paired.where(~same).isEmpty()


def benchmark_summary_methods(spark: SparkSession, data_dir: str, times: int = 3) -> DataFrame:
    """Run each method ``times`` times over all readings: its time, its cities and whether it agrees.

    Every run computes the summary anew and stores it; ``time`` is in
    nanoseconds and ends when the whole result is stored. ``agrees`` compares
    it with the first run of the first method.
    """
    runs, first = [], None
    for run_no in range(1, times + 1):
        for method, summary in METHODS.items():
            start = time.perf_counter_ns()
            result = stage(spark, summary(spark, data_dir).select("city", "high", "low", "avg"), f"benchmark_{method}")
            taken = time.perf_counter_ns() - start
            first = first or result
            runs.append((method, run_no, taken, result.count(), same_summaries(first, result)))
    return spark.createDataFrame(runs, "method string, run_no int, time long, cities long, agrees boolean")
