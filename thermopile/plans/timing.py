"""Jobs over the benchmark timing log (``timing_log``) and its lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermopile.operators import timing as T
from thermopile.operators.earlier_medians import medians_of_earlier_days
from thermopile.sources.tables import read_table

_RUNS = "SELECT DISTINCT ON (run_id) * FROM timing_log"
_METHOD = ("CASE WHEN strpos(m1, ', rows))') > 0 THEN "
           "substr(m1, 1, strpos(m1, ', rows))') - 1) || substr(m1, strpos(m1, ', rows))') + 8) "
           "ELSE m1 END")
_M1 = ("CASE WHEN strpos(expr, 'summarize_city(head(') > 0 THEN "
       "substr(expr, 1, strpos(expr, 'summarize_city(head(') - 1) || "
       "substr(expr, strpos(expr, 'summarize_city(head(') + 20) ELSE expr END")
_RUNS_WITH_METHOD = f"""
SELECT run_id, expr, rows, time, time / 1e9 AS seconds, {_METHOD} AS method
FROM (SELECT *, {_M1} AS m1 FROM ({_RUNS}))
"""
_CANONICAL = ", ".join(f"'{m}'" for m in T.CANONICAL_METHODS)

# Reference SQL (DuckDB).
TIMING_MEDIAN_PER_EXPR_SQL = f"""
SELECT expr, rows, median(time / 1e9) AS seconds, count(time) AS runs
FROM ({_RUNS}) GROUP BY expr, rows
"""

TIMING_RUN_STATS_SQL = f"""
WITH r AS ({_RUNS}),
s AS (SELECT expr, rows, count(*) AS runs, count(*) FILTER (WHERE time IS NULL) AS failed,
             count(*) FILTER (WHERE time = 0) AS zero_time, min(time / 1e9) AS min_s,
             median(time / 1e9) AS median_s, max(time / 1e9) AS max_s
      FROM r GROUP BY expr, rows)
SELECT s.*, (SELECT count(*) FROM r WHERE r.expr = s.expr AND r.rows = s.rows
                                      AND r.time / 1e9 > 3 * s.median_s) AS slow_runs
FROM s
"""

METHOD_COMPARISON_TABLE_SQL = f"""
WITH m AS (SELECT rows, median(seconds) FILTER (WHERE method = 'frame_eager') AS baseline_s,
                  median(seconds) FILTER (WHERE method = 'frame_lazy') AS challenger_s
           FROM ({_RUNS_WITH_METHOD})
           WHERE method IN ('frame_eager', 'frame_lazy') AND time IS NOT NULL GROUP BY rows)
SELECT m.rows, baseline_s, challenger_s,
       CASE WHEN baseline_s = 0 THEN NULL ELSE challenger_s / baseline_s END AS ratio,
       l.data_size
FROM m LEFT JOIN size_labels l ON m.rows = l.rows
"""

TIMING_WIDE_BY_METHOD_SQL = f"""
SELECT rows, {", ".join(f"median(seconds) FILTER (WHERE method = '{m}') AS {m}"
                        for m in T.CANONICAL_METHODS)}
FROM ({_RUNS_WITH_METHOD}) WHERE method IN ({_CANONICAL}) AND time IS NOT NULL
GROUP BY rows
"""

METHODS_ORDERED_BY_MEDIAN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY median_s, method) AS INTEGER) AS pos, method, median_s, runs
FROM (SELECT method, median(seconds) AS median_s, count(*) AS runs
      FROM ({_RUNS_WITH_METHOD}) WHERE method IN ({_CANONICAL}) AND time IS NOT NULL
      GROUP BY method)
"""

TIMING_WITH_FAMILY_SQL = f"""
SELECT r.run_id, r.method, g.family, r.rows, r.seconds
FROM ({_RUNS_WITH_METHOD}) r LEFT JOIN method_groups g ON r.method = g.method
"""

SIZE_CROSSOVER_POINT_SQL = f"""
WITH med AS (SELECT method, rows, median(seconds) AS s FROM ({_RUNS_WITH_METHOD})
             WHERE method IN ({_CANONICAL}) AND time IS NOT NULL GROUP BY method, rows),
names AS (SELECT unnest([{_CANONICAL}]) AS method),
pairs AS (SELECT a.method AS baseline, b.method AS challenger FROM names a, names b
          WHERE a.method <> b.method),
cmp AS (SELECT a.method AS baseline, b.method AS challenger, a.rows, b.s < a.s AS faster
        FROM med a JOIN med b ON a.rows = b.rows AND a.method <> b.method),
c AS (SELECT baseline, challenger, min(rows) AS crossover_rows FROM cmp x
      WHERE faster AND NOT EXISTS (SELECT 1 FROM cmp y WHERE y.baseline = x.baseline
            AND y.challenger = x.challenger AND y.rows > x.rows AND NOT y.faster)
      GROUP BY baseline, challenger)
SELECT p.baseline, p.challenger, c.crossover_rows
FROM pairs p LEFT JOIN c ON p.baseline = c.baseline AND p.challenger = c.challenger
"""


FULL_SIZE_METHOD_RANKING_SQL = f"""
WITH r AS (SELECT *, regexp_extract(expr, '^summarize_city\\(([A-Za-z][A-Za-z0-9_]*)\\)$', 1) AS method
           FROM ({_RUNS}) WHERE time IS NOT NULL),
m AS (SELECT rows, method, round_even(median(time) / 1e9, 2) AS seconds, count(*) AS runs
      FROM r WHERE method <> '' GROUP BY rows, method)
SELECT m.rows, CAST(row_number() OVER (PARTITION BY m.rows ORDER BY seconds, encode(m.method)) AS INTEGER) AS pos,
       m.method, upper(m.method[1]) || lower(m.method[2:]) AS label, family, seconds, runs
FROM m LEFT JOIN method_groups g ON m.method = g.method
"""

TIMING_DRIFT_SQL = f"""
WITH r AS (SELECT expr, rows, time, CAST(recorded_at AS DATE) AS day FROM ({_RUNS}) WHERE time IS NOT NULL),
d AS (SELECT expr, rows, day, count(*) AS runs, median(time) / 1e9 AS seconds FROM r GROUP BY expr, rows, day),
e AS (SELECT d.expr, d.rows, d.day, count(r.time) AS earlier_runs, median(r.time) / 1e9 AS earlier_seconds
      FROM d LEFT JOIN r ON r.expr = d.expr AND r.rows = d.rows AND r.day < d.day
      GROUP BY d.expr, d.rows, d.day)
SELECT d.expr, d.rows, d.day, runs, seconds, earlier_runs, earlier_seconds,
       CASE WHEN earlier_seconds <> 0 THEN seconds / earlier_seconds END AS ratio
FROM d JOIN e ON d.expr = e.expr AND d.rows = e.rows AND d.day = e.day
"""


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.distinct_runs(read_table(spark, data_dir, "timing_log"))


def _canonical_medians(spark: SparkSession, data_dir: str, keys: list[str]) -> DataFrame:
    runs = (T.with_method(_runs(spark, data_dir))
            .where(F.col("method").isin(T.CANONICAL_METHODS) & F.col("time").isNotNull()))
    return T.median_per(runs, keys)


def timing_median_per_expr(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """Median run time in seconds per expression and size, optionally rounded half to even."""
    return T.median_per(_runs(spark, data_dir), ["expr", "rows"], digits)


def timing_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per expression and size: runs, failures, zero times, spread and slow outliers."""
    return T.run_stats(_runs(spark, data_dir), ["expr", "rows"])


def method_comparison_table(spark: SparkSession, data_dir: str, baseline: str = "frame_eager",
                            challenger: str = "frame_lazy") -> DataFrame:
    """Two methods' median seconds side by side per size, their ratio and the size label."""
    runs = (T.with_method(_runs(spark, data_dir))
            .where(F.col("method").isin(baseline, challenger) & F.col("time").isNotNull()))
    wide = T.median_per(runs, ["rows", "method"]).groupBy("rows").agg(
        F.max(F.when(F.col("method") == baseline, F.col("seconds"))).alias("baseline_s"),
        F.max(F.when(F.col("method") == challenger, F.col("seconds"))).alias("challenger_s"))
    ratio = F.when(F.col("baseline_s") != 0, F.col("challenger_s") / F.col("baseline_s"))
    labels = read_table(spark, data_dir, "size_labels")
    return (wide.join(labels, "rows", "left")
            .select("rows", "baseline_s", "challenger_s", ratio.alias("ratio"), "data_size"))


def timing_wide_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median seconds per size with one column per canonical method."""
    medians = _canonical_medians(spark, data_dir, ["rows", "method"])
    return (medians.groupBy("rows").pivot("method", T.CANONICAL_METHODS)
            .agg(F.first("seconds")).select("rows", *T.CANONICAL_METHODS))


def methods_ordered_by_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical methods ranked by their median run time over all sizes."""
    medians = _canonical_medians(spark, data_dir, ["method"])
    order = Window.orderBy(F.col("seconds"), F.col("method"))
    return medians.select(F.row_number().over(order).cast("int").alias("pos"), "method",
                          F.col("seconds").alias("median_s"), "runs")


def timing_with_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run with its method label, the method's family, size and seconds."""
    runs = T.with_method(_runs(spark, data_dir))
    groups = read_table(spark, data_dir, "method_groups")
    return (runs.join(groups, "method", "left")
            .select("run_id", "method", "family", "rows", T.seconds().alias("seconds")))


def size_crossover_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ordered pair of canonical methods, the size from which the challenger wins for good."""
    medians = _canonical_medians(spark, data_dir, ["method", "rows"])
    return T.crossover_points(medians, T.CANONICAL_METHODS)


def full_size_method_ranking(spark: SparkSession, data_dir: str, digits: int = 2) -> DataFrame:
    """Methods ranked by median seconds on whole tables of each size, labelled for a report."""
    runs = T.full_size_runs(_runs(spark, data_dir)).where(F.col("time").isNotNull())
    order = Window.partitionBy("rows").orderBy("seconds", "method")
    return (T.median_per(runs, ["rows", "method"], digits)
            .withColumn("pos", F.row_number().over(order))
            .join(read_table(spark, data_dir, "method_groups"), "method", "left")
            .select("rows", "pos", "method", F.initcap("method").alias("label"), "family", "seconds", "runs"))


def timing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's median seconds per expression and size against all its earlier runs, to notice slow changes."""
    keys = ["expr", "rows", "day"]
    runs = (_runs(spark, data_dir).where(F.col("time").isNotNull())
            .select("expr", "rows", F.to_date("recorded_at").alias("day"), "time"))
    earlier = medians_of_earlier_days(runs, ["expr", "rows"], "day", "time")
    before = F.col("earlier_median") / F.lit(1e9)
    return (T.median_per(runs, keys).join(earlier, keys)
            .select(*keys, "runs", "seconds", F.col("earlier_n").alias("earlier_runs"), before.alias("earlier_seconds"),
                    F.when(before != 0, F.col("seconds") / before).alias("ratio")))
