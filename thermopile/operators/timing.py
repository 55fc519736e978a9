"""Analysis of benchmark timing logs: medians, run statistics, method comparisons.

A log row is one timed run: ``run_id``, the timed expression ``expr``, the
input size ``rows`` and ``time`` in nanoseconds. A redelivered run repeats its
``run_id`` and counts once. A null time is a failed run and is skipped; a
zero time is kept. Medians of an even count are the mean of the two middle
values (Spark's ``median`` interpolates linearly, which is the same).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermopile.functions.text import remove_first

# The method labels that the comparisons cover, as they appear in expressions.
CANONICAL_METHODS = ["base_frame", "columnar_table", "frame_eager", "frame_lazy",
                     "keyed_table", "sql_view", "sql_wrapper"]

# The middle of a group is sought between these shares of it around one half;
# the sketch misses a rank by at most one part in its accuracy, a tenth of that.
MIDDLE = 0.001
SKETCH_ACCURACY = 10_000

# The call text around the method label in a timed expression.
CALL_PREFIX = "summarize_city(head("
CALL_SUFFIX = ", rows))"
# A call on the whole table: the method's name alone between the parentheses.
FULL_SIZE_CALL = r"^summarize_city\(([A-Za-z][A-Za-z0-9_]*)\)\z"


def distinct_runs(log: DataFrame) -> DataFrame:
    """One row per run_id.

    Repeats of a run are identical rows, so removing duplicate rows keeps one
    per run_id, as a hash aggregate on the whole row.
    """
    return log.distinct()


def seconds() -> Column:
    return F.col("time") / F.lit(1e9)


def method_of(expr: Column) -> Column:
    """The method label: the expression without the first call prefix and suffix."""
    return remove_first(remove_first(expr, CALL_PREFIX), CALL_SUFFIX)


def with_method(log: DataFrame) -> DataFrame:
    return log.withColumn("method", method_of(F.col("expr")))


def median_per(log: DataFrame, keys: list[str], digits: int | None = None) -> DataFrame:
    """Median seconds and non-failed run count per group (failed runs skipped).

    A quantile sketch of bounded size gives each group a narrow range of times
    that surely holds its middle. Only times inside that range are sorted;
    those below it are counted. So no task holds a group, however many runs
    it has.
    """
    sketch = F.percentile_approx("time", [0.5 - MIDDLE, 0.5 + MIDDLE], SKETCH_ACCURACY)
    groups = log.groupBy(*keys).agg(sketch.alias("_range"), F.count("time").alias("runs"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    ranges = groups.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_range")[0].alias("_low"),
                           F.col("_range")[1].alias("_high"), F.col("runs").alias("_runs"))
    inside = F.when(F.col("time") >= F.col("_low"), F.col("time"))
    counted = (log.join(ranges, same).where(F.col("time") <= F.col("_high"))
               .groupBy(*[f"_{k}" for k in keys], "_runs", inside.alias("_time")).agg(F.count(F.lit(1)).alias("_n")))
    upto = F.sum("_n").over(Window.partitionBy(*[f"_{k}" for k in keys]).orderBy(F.col("_time").asc_nulls_first())
                            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    at = lambda rank: F.max(F.when((F.col("_upto") >= rank) & (F.col("_upto") - F.col("_n") < rank), F.col("_time")))
    middle = (at(F.ceil(F.col("_runs") / 2)) + at(F.floor(F.col("_runs") / 2) + 1)) / F.lit(2e9)
    if digits is not None:
        middle = F.bround(middle, digits)
    medians = (counted.withColumn("_upto", upto).groupBy(*[f"_{k}" for k in keys])
               .agg(middle.alias("seconds")))
    return groups.join(medians, same, "left").select(*keys, "seconds", "runs")


def run_stats(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: runs, failures, zero times, min/median/max seconds and slow runs.

    A slow run takes more than three times its group's median. The medians
    are joined back to the runs, so no group is gathered whole into one task.
    """
    s = seconds()
    counts = log.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("time").isNull(), 1)).alias("failed"),
        F.count(F.when(F.col("time") == 0, 1)).alias("zero_time"),
        F.min(s).alias("min_s"), F.max(s).alias("max_s"))
    medians = median_per(log, keys).select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("seconds").alias("_m"))
    stats = (counts.join(medians, [counts[k].eqNullSafe(medians[f"_{k}"]) for k in keys])
             .select(*keys, "runs", "failed", "zero_time", "min_s", F.col("_m").alias("median_s"), "max_s"))
    cond = [log[k].eqNullSafe(medians[f"_{k}"]) for k in keys]
    slow = (log.join(medians, cond)
            .groupBy(*[F.col(f"_{k}").alias(k) for k in keys])
            .agg(F.count(F.when(s > F.lit(3) * F.col("_m"), 1)).alias("slow_runs")))
    return (stats.join(slow, [stats[k].eqNullSafe(slow[k]) for k in keys], "left")
            .select(*[stats[k] for k in keys], "runs", "failed", "zero_time", "min_s",
                    "median_s", "max_s", F.coalesce(slow["slow_runs"], F.lit(0)).alias("slow_runs")))


def crossover_points(medians: DataFrame, methods: list[str]) -> DataFrame:
    """For each ordered pair of methods, the size from which the challenger is faster for good.

    ``medians`` has (method, rows, seconds). Sizes count where both methods
    have a median; the answer is the smallest such size where the challenger
    is faster there and at every larger size, else null.

    The pairs come from the given method list: each median row is expanded to
    the other methods and joined to their medians on (method, size), an
    equi-join, so at most ``len(methods) - 1`` partners meet per row.
    """
    listed = F.array(*[F.lit(x) for x in methods])

    def others(of: Column) -> Column:
        return F.filter(listed, lambda x: x != of)

    m = medians.where(F.col("method").isin(methods) & F.col("seconds").isNotNull())
    b = m.select(F.col("method").alias("baseline"), F.explode(others(F.col("method"))).alias("challenger"),
                 "rows", F.col("seconds").alias("b_s"))
    c = m.select(F.col("method").alias("challenger"), "rows", F.col("seconds").alias("c_s"))
    pairs = (b.join(c, ["challenger", "rows"])
             .withColumn("faster", F.col("c_s") < F.col("b_s")))
    pair = Window.partitionBy("baseline", "challenger")
    last_slow = F.max(F.when(~F.col("faster"), F.col("rows"))).over(pair)
    crossing = (pairs.withColumn("_last_slow", last_slow)
                .where(F.col("faster") & (F.col("_last_slow").isNull()
                                          | (F.col("rows") > F.col("_last_slow"))))
                .groupBy("baseline", "challenger")
                .agg(F.min("rows").alias("crossover_rows")))
    all_pairs = (medians.sparkSession.range(1)
                 .select(F.explode(listed).alias("baseline"))
                 .select("baseline", F.explode(others(F.col("baseline"))).alias("challenger")))
    return all_pairs.join(crossing, ["baseline", "challenger"], "left")


def full_size_runs(log: DataFrame) -> DataFrame:
    """Runs whose expression passes a whole table to the timed call, with their ``method``."""
    method = F.regexp_extract("expr", FULL_SIZE_CALL, 1)
    return log.withColumn("method", method).where(F.col("method") != "")
