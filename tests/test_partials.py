"""Partial summaries: reference SQL, merge laws and restartable upserts."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same_rows, check_against_sql, duckdb_rows
from thermopile.operators import partials
from thermopile.operators.summary import city_summary
from thermopile.plans import partials as P

CASES = [
    (P.merge_partial_summaries, P.MERGE_PARTIAL_SUMMARIES_SQL),
    (P.superseded_partials, P.SUPERSEDED_PARTIALS_SQL),
    (P.partials_with_city_totals, P.PARTIALS_WITH_CITY_TOTALS_SQL),
    (P.chunk_partial_summaries, P.CHUNK_PARTIAL_SUMMARIES_SQL),
    (P.combined_archive_and_new_summary, P.COMBINED_ARCHIVE_AND_NEW_SUMMARY_SQL),
    (P.upsert_partial_summaries, P.UPSERT_PARTIAL_SUMMARIES_SQL),
    (P.archive_chunk_files, P.ARCHIVE_CHUNK_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    check_against_sql(job(spark, data_dir), sql, data_dir)


def test_merge_of_partials_equals_direct(spark, data_dir):
    assert P.verify_merge_matches_direct(spark, data_dir).count() == 0


def test_verify_reports_a_changed_value(spark):
    direct = spark.createDataFrame([("A", 1.0, 0.0), ("B", 2.0, 1.0), (None, 3.0, 3.0)],
                                   "city STRING, high DOUBLE, low DOUBLE")
    other = spark.createDataFrame([("A", 1.0, 0.0), ("B", 2.5, 1.0)],
                                  "city STRING, high DOUBLE, low DOUBLE")
    from thermopile.operators.compare import keyed_differences
    got = keyed_differences(direct, other, "city", ["high", "low"]).collect()
    assert_same_rows([tuple(r) for r in got], [
        ("B", "high", 2.0, 2.5), (None, "high", 3.0, None), (None, "low", 3.0, None)])


def test_weighted_merge_not_unweighted(spark):
    rows = [(1, "Alpha", 1.0), (1, "Alpha", 2.0), (1, "Alpha", 3.0), (2, "Alpha", 10.0),
            (1, "Beta", -5.5), (2, "Beta", -0.5), (2, "Zürich", 0.0)]
    df = spark.createDataFrame(rows, "chunk BIGINT, city STRING, temp DOUBLE")
    merged = {r.city: r.avg for r in partials.merge_partials(partials.chunk_partials(df)).collect()}
    assert merged["Alpha"] == 4.0
    direct = {r.city: r.avg for r in city_summary(df).collect()}
    assert direct == merged


def test_upsert_resumes_and_replays_without_change(spark, data_dir, scratch_dir):
    path = os.path.join(scratch_dir, "upsert-" + os.path.basename(data_dir))
    P.upsert_partial_summaries(spark, data_dir, batches=4, table_path=path, stop_after=2)
    first = P.upsert_partial_summaries(spark, data_dir, batches=4, table_path=path).collect()
    again = P.upsert_partial_summaries(spark, data_dir, batches=4, table_path=path).collect()
    cols, expected = duckdb_rows(P.UPSERT_PARTIAL_SUMMARIES_SQL, data_dir)
    assert_same_rows([tuple(r) for r in first], expected)
    assert_same_rows([tuple(r) for r in again], expected)
