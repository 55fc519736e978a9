"""Timing-log analysis against reference SQL and a hand-built log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, check_against_sql
from thermopile.operators import timing as T
from thermopile.plans import timing as P

CASES = [
    (P.timing_median_per_expr, P.TIMING_MEDIAN_PER_EXPR_SQL),
    (P.timing_run_stats, P.TIMING_RUN_STATS_SQL),
    (P.method_comparison_table, P.METHOD_COMPARISON_TABLE_SQL),
    (P.timing_wide_by_method, P.TIMING_WIDE_BY_METHOD_SQL),
    (P.methods_ordered_by_median, P.METHODS_ORDERED_BY_MEDIAN_SQL),
    (P.timing_with_family, P.TIMING_WITH_FAMILY_SQL),
    (P.size_crossover_point, P.SIZE_CROSSOVER_POINT_SQL),
    (P.full_size_method_ranking, P.FULL_SIZE_METHOD_RANKING_SQL),
    (P.timing_drift, P.TIMING_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    check_against_sql(job(spark, data_dir), sql, data_dir)


def test_method_label_removes_only_first_occurrences(spark):
    df = spark.createDataFrame([("summarize_city(head(frame_lazy, rows))",),
                                ("summarize_city(head(frame_lazy,rows))",),
                                ("summarize_city(sql_view)",)], "expr STRING")
    got = [r.m for r in df.select(T.method_of(F.col("expr")).alias("m")).collect()]
    assert got == ["frame_lazy", "frame_lazy,rows))", "summarize_city(sql_view)"]


def test_small_log_medians_and_comparison(spark):
    rows = [(1, "do_alpha(x)", 10, 1_000_000_000), (2, "do_alpha(x)", 10, 3_000_000_000),
            (3, "do_beta(x)", 10, 4_000_000_000), (4, "do_alpha(x)", 20, 0),
            (5, "do_beta(x)", 20, 1_000_000_000), (6, "do_alpha(x)", 30, 3_000_000_000),
            (6, "do_alpha(x)", 30, 3_000_000_000), (7, "do_beta(x)", 30, None)]
    log = spark.createDataFrame(rows, "run_id BIGINT, expr STRING, rows BIGINT, time BIGINT")
    got = T.median_per(T.distinct_runs(log), ["expr", "rows"]).collect()
    assert_same_rows([tuple(r) for r in got], [
        ("do_alpha(x)", 10, 2.0, 2), ("do_beta(x)", 10, 4.0, 1), ("do_alpha(x)", 20, 0.0, 1),
        ("do_beta(x)", 20, 1.0, 1), ("do_alpha(x)", 30, 3.0, 1), ("do_beta(x)", 30, None, 0)])


def test_crossover_needs_challenger_faster_at_every_larger_size(spark):
    med = spark.createDataFrame(
        [("a", 1, 1.0), ("b", 1, 2.0), ("a", 2, 2.0), ("b", 2, 1.0), ("a", 3, 1.0), ("b", 3, 2.0),
         ("a", 4, 5.0), ("b", 4, 1.0), ("a", 5, 5.0), ("b", 5, 1.0)],
        "method STRING, rows BIGINT, seconds DOUBLE")
    got = {(r.baseline, r.challenger): r.crossover_rows
           for r in T.crossover_points(med, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == 4
    assert got[("b", "a")] is None
    assert got[("a", "c")] is None
    assert len(got) == 6


def test_median_of_a_large_group_of_different_times_is_exact(spark):
    log = spark.range(60_000).selectExpr("'f(x)' AS expr", "id % 2 AS rows", "pmod(xxhash64(id), 1000000007) AS time")
    got = {r.rows: (r.seconds, r.runs) for r in T.median_per(log, ["expr", "rows"]).collect()}
    wanted = log.groupBy("rows").agg(F.median("time").alias("m")).collect()
    assert got == {r.rows: (r.m / 1e9, 30_000) for r in wanted}
