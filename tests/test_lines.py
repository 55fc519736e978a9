"""Raw-line parsing against reference SQL and hand-built edge cases."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows, check_against_sql
from thermopile.plans import lines as P
from thermopile.sources import lines as L

CASES = [
    (P.ingest_measurement_lines, P.INGEST_MEASUREMENT_LINES_SQL),
    (P.quarantine_malformed_lines, P.QUARANTINE_MALFORMED_LINES_SQL),
    (P.chunk_file_quality_report, P.CHUNK_FILE_QUALITY_REPORT_SQL),
    (P.lines_city_summary, P.LINES_CITY_SUMMARY_SQL),
    (P.first_n_readings, P.FIRST_N_READINGS_SQL),
    (P.prefix_size_summaries, P.PREFIX_SIZE_SUMMARIES_SQL),
    (P.inferred_chunk_file_types, P.INFERRED_CHUNK_FILE_TYPES_SQL),
    (P.repeated_chunk_files, P.REPEATED_CHUNK_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    check_against_sql(job(spark, data_dir), sql, data_dir)


def test_edge_case_lines(spark):
    rows = [
        ("f1", 1, "Portland ;12"),
        ("f1", 2, "Washington,D.C.;-3.5"),
        ("f1", 3, '"Washington,D.C.;14.6"'),
        ("f1", 4, "Zürich;NA"),
        ("f1", 5, "Zürich;"),
        ("f1", 6, "Zürich;warm"),
        ("f1", 7, "Zürich;1;2"),
        ("f1", 8, "   "),
        ("f1", 9, "Oslo ; +4.5\r"),
        ("f1", 10, "Oslo;−2"),
        ("f1", 11, "Oslo;12."),
        ("f1", 11, "Oslo;12."),
        ("f1", 12, " ;3"),
    ]
    df = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING")
    got = L.classify_lines(df.selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS file_time"))
    result = {r.line_no: (r.status, r.reason, r.city, r.temp) for r in got.collect()}
    assert result[1] == ("valid", None, "Portland", 12.0)
    assert result[2] == ("valid", None, "Washington,D.C.", -3.5)
    assert result[3] == ("malformed", "bad_city", None, None)
    assert result[4] == ("valid", None, "Zürich", None)
    assert result[5] == ("valid", None, "Zürich", None)
    assert result[6] == ("malformed", "bad_temp", None, None)
    assert result[7] == ("malformed", "field_count", None, None)
    assert result[8] == ("empty", None, None, None)
    assert result[9] == ("valid", None, "Oslo", 4.5)
    assert result[10] == ("valid", None, "Oslo", -2.0)
    assert result[11] == ("malformed", "bad_temp", None, None)
    assert result[12] == ("malformed", "bad_city", None, None)
    assert len(result) == 12


def test_prefix_sizes_beyond_input_take_everything(spark, data_dir):
    got = P.prefix_size_summaries(spark, data_dir, sizes=[5, 10**9])
    small = got.where("limit_rows = 5").groupBy().sum("n").collect()[0][0]
    assert small == 5
    total = got.where("limit_rows = 1000000000").groupBy().sum("n").collect()[0][0]
    assert total == P.ingest_measurement_lines(spark, data_dir).count()
    assert_same_rows([], [])


def test_prefix_reads_only_the_files_it_needs(spark, tmp_path):
    # Made up: 40 files of 10 lines, of which every second one is valid.
    lines = spark.range(400).selectExpr(
        "concat('chunk_', lpad(id div 10, 4, '0'), '.txt') AS file_name", "id % 10 + 1 AS line_no",
        "if(id % 2 = 0, concat('Oslo;', id), '# note') AS line", "timestamp_ntz'2026-03-01 00:00:00' AS file_time")
    lines.write.parquet(f"{tmp_path}/measurement_lines.parquet")
    first = P.first_n_readings(spark, str(tmp_path), 12)
    assert [(r.pos, r.temp) for r in first.orderBy("pos").collect()] == [(k + 1, 2.0 * k) for k in range(12)]
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(file_name,chunk_0002.txt)" in plan.replace(" ", "")
    assert P.first_n_readings(spark, str(tmp_path), 0).count() == 0
    assert P.first_n_readings(spark, str(tmp_path), 199).count() == 199
    assert P.first_n_readings(spark, str(tmp_path), 900).count() == 200


def test_text_of_valid_lines_is_not_shuffled(spark, data_dir):
    plan = L.valid_readings(P.measurement_lines(spark, data_dir))._jdf.queryExecution().optimizedPlan().toString()
    aggregate = next(row for row in plan.splitlines() if "Aggregate" in row)
    assert "line#" not in aggregate and "city" in aggregate
