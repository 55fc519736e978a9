"""Readings summaries against reference SQL, plus small hand-built cases."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows, check_against_sql
from thermopile.operators import summary
from thermopile.plans import readings as R

CASES = [
    (R.city_temperature_summary, R.CITY_TEMPERATURE_SUMMARY_SQL),
    (R.city_summary_with_count, R.CITY_SUMMARY_WITH_COUNT_SQL),
    (R.exact_decimal_city_summary, R.EXACT_DECIMAL_CITY_SUMMARY_SQL),
    (R.city_total_min_max, R.CITY_TOTAL_MIN_MAX_SQL),
    (R.city_row_counts, R.CITY_ROW_COUNTS_SQL),
    (R.city_share_of_readings, R.CITY_SHARE_OF_READINGS_SQL),
    (R.city_spread_stats, R.CITY_SPREAD_STATS_SQL),
    (R.city_quartile_summary, R.CITY_QUARTILE_SUMMARY_SQL),
    (R.sorted_city_summary, R.SORTED_CITY_SUMMARY_SQL),
    (R.distinct_city_names, R.DISTINCT_CITY_NAMES_SQL),
    (R.top_cities_by_readings, R.TOP_CITIES_BY_READINGS_SQL),
    (R.per_chunk_city_coverage, R.PER_CHUNK_CITY_COVERAGE_SQL),
    (R.city_temperature_histogram, R.CITY_TEMPERATURE_HISTOGRAM_SQL),
    (R.top_readings_per_city, R.TOP_READINGS_PER_CITY_SQL),
    (R.city_temperature_summary_sql, R.CITY_TEMPERATURE_SUMMARY_SQL),
    (R.partition_partial_summaries, R.CITY_SUMMARY_WITH_COUNT_SQL),
    (R.city_temperature_summary_by_month, R.CITY_TEMPERATURE_SUMMARY_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    check_against_sql(job(spark, data_dir), sql, data_dir)


def _readings(spark, rows):
    return spark.createDataFrame(rows, "chunk BIGINT, city STRING, temp DOUBLE")


def test_small_summary_with_nulls_and_nan(spark):
    df = _readings(spark, [(1, "Alpha", 1.0), (1, "Alpha", None), (2, "Alpha", 3.0),
                           (1, "Beta", None), (2, None, 5.0), (2, "Beta", float("nan"))])
    got = summary.city_summary(df, with_counts=True).collect()
    assert_same_rows([tuple(r) for r in got], [
        ("Alpha", 3.0, 1.0, 2.0, 3, 2),
        ("Beta", None, None, None, 2, 0),
        (None, 5.0, 5.0, 5.0, 1, 1),
    ])


def test_empty_input_gives_no_rows(spark):
    assert summary.city_summary(_readings(spark, [])).count() == 0


def test_quartiles_interpolate_linearly(spark):
    rows = [(1, "Alpha", 1.0), (1, "Alpha", 2.0), (1, "Alpha", 3.0), (2, "Alpha", 10.0),
            (1, "Beta", -5.5), (2, "Beta", -0.5), (2, "Zürich", 0.0)]
    got = summary.quartile_summary(_readings(spark, rows)).collect()
    assert_same_rows([tuple(r) for r in got], [
        ("Alpha", 1.0, 1.75, 2.5, 4.0, 4.75, 10.0, 4),
        ("Beta", -5.5, -4.25, -3.0, -3.0, -1.75, -0.5, 2),
        ("Zürich", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1),
    ])


def test_flagship_plan_has_one_exchange_and_partial_aggregation(spark, data_dir):
    plan = R.city_temperature_summary(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1
    assert "partial_max" in plan or "partial_" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = R.city_row_counts(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<city:string>" in plan


def test_sql_and_dataframe_forms_plan_the_same(spark, data_dir):
    a = R.city_temperature_summary(spark, data_dir)
    b = R.city_temperature_summary_sql(spark, data_dir)
    assert a._jdf.queryExecution().optimizedPlan().sameResult(b._jdf.queryExecution().optimizedPlan())
