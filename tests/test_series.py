"""Jobs over readings with their time, name suggestions, value history and the benchmark."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from tests.oracle import check_against_sql
from thermopile.operators.series import daily_series, record_log
from thermopile.operators.station_pages import NUMERIC_COLUMNS, value_history
from thermopile.operators.stations import nearest_names
from thermopile.plans import benchmark, pages, series, stations

CASES = [
    (series.station_table_from_readings, series.STATION_TABLE_FROM_READINGS_SQL),
    (series.daily_station_series, series.DAILY_STATION_SERIES_SQL),
    (series.temperature_record_log, series.TEMPERATURE_RECORD_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    # Means of values around zero may differ by rounding alone.
    check_against_sql(job(spark, data_dir), sql, data_dir, near=1e-12)


def _readings(spark, rows):
    made = [(dt.datetime(2024, 1, day, hour), city, temp) for day, hour, city, temp in rows]
    return spark.createDataFrame(made, "read_at timestamp_ntz, city string, temp double")


def test_missing_days_lie_on_a_line_between_their_neighbours(spark):
    df = _readings(spark, [(1, 1, "Oslo", 1.0), (1, 9, " OSLO", 3.0), (5, 0, "oslo", 10.0), (3, 0, "oslo", float("nan"))])
    assert [(r.day.day, r.temp, r.n_valid) for r in daily_series(df).orderBy("day").collect()] == [
        (1, 2.0, 2), (2, 4.0, 0), (3, 6.0, 0), (4, 8.0, 0), (5, 10.0, 1)]


def test_equalled_records_and_lower_values_of_a_moment_set_none(spark):
    df = _readings(spark, [(1, 0, "a", 5.0), (2, 0, "a", 5.0), (3, 0, "a", 6.0), (3, 0, "a", 7.0), (4, 0, "a", 4.0)])
    got = [(r.kind, r.read_at.day, r.temp, r.previous_temp) for r in record_log(df).orderBy("kind", "read_at").collect()]
    assert got == [("high", 1, 5.0, None), ("high", 3, 7.0, 5.0), ("low", 1, 5.0, None), ("low", 4, 4.0, 5.0)]


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_are_the_nearest_station_names(spark, data_dir):
    known = {r.city_key for r in stations.S.station_keys(stations._stations(spark, data_dir)).collect()} - {None}
    readings = stations.normalized_city_summary(spark, data_dir).collect()
    wanted = {}
    for r in readings:
        if r.city_key is not None and r.city_key not in known:
            near = sorted((_distance(r.city_key, k), k.encode()) for k in known)
            ties = [x for x in near if x[0] == near[0][0]]
            wanted[r.city_key] = (r.n, near[0][1].decode(), near[0][0], len(ties))
    got = {r.city_key: tuple(r)[1:] for r in stations.suggested_station_names(spark, data_dir).collect()}
    assert got == wanted and wanted


def test_names_without_any_station_stay_in_the_list(spark):
    unknown = spark.createDataFrame([("oslo", 2)], "city_key string, n long")
    assert [tuple(r) for r in nearest_names(unknown, unknown.select("city_key").where("n > 5")).collect()] == [
        ("oslo", 2, None, None, 0)]


def test_names_in_several_blocks_are_all_compared(spark):
    known = spark.range(1500).select(F.format_string("name %04d", "id").alias("city_key"))
    unknown = spark.createDataFrame([("name 07x3", 1)], "city_key string, n long")
    assert tuple(nearest_names(unknown, known).first()) == ("name 07x3", 1, "name 0703", 1, 10)


def test_values_that_return_form_a_new_version(spark):
    rows = [("N", "Oslo", 1, 1, 1, dt.datetime(2026, 3, d), *[float(v)] * 13) for d, v in ((1, 5), (2, 5), (3, 6), (4, 5))]
    rows.append(("N", "Oslo", 0, 1, 1, dt.datetime(2026, 3, 3), *[9.0] * 13))
    schema = "Country string, City string, page_id long, table_no int, row_no int, fetched_at timestamp_ntz, " + ", ".join(
        f"{c} double" for c in NUMERIC_COLUMNS)
    got = value_history(spark.createDataFrame(rows, schema)).orderBy("version").collect()
    assert [(r.version, r.Year, r.valid_from.day, r.valid_to and r.valid_to.day, r.fetches) for r in got] == [
        (1, 5.0, 1, 3, 2), (2, 6.0, 3, 4, 1), (3, 5.0, 4, None, 1)]


def test_newest_versions_hold_the_latest_values(spark, data_dir):
    history = pages.station_value_history(spark, data_dir).collect()
    newest = {(r.Country, r.City): [r[c] for c in NUMERIC_COLUMNS] for r in history if r.valid_to is None}
    latest = pages.latest_station_values(spark, data_dir).collect()
    assert newest == {(r.Country, r.City): [r[c] for c in NUMERIC_COLUMNS] for r in latest}
    key = lambda r: (r.Country, r.City)
    for _, versions in itertools.groupby(sorted(history, key=lambda r: (*key(r), r.version)), key):
        versions = list(versions)
        assert [r.version for r in versions] == list(range(1, len(versions) + 1))
        assert [r.valid_to for r in versions[:-1]] == [r.valid_from for r in versions[1:]]


def test_all_summary_methods_agree(spark, data_dir):
    runs = benchmark.benchmark_summary_methods(spark, data_dir, times=2).collect()
    assert {(r.method, r.run_no) for r in runs} == {(m, k) for m in benchmark.METHODS for k in (1, 2)}
    assert all(r.agrees and r.time > 0 for r in runs) and len({r.cities for r in runs}) == 1


def test_differing_summaries_do_not_agree(spark):
    made = lambda *rows: spark.createDataFrame(rows, "city string, high double, low double, avg double")
    a = made((None, 2.0, 1.0, 1.5), ("x", None, None, None))
    assert benchmark.same_summaries(a, made((None, 2.0, 1.0, 1.5 + 1e-9), ("x", None, None, None)))
    assert not benchmark.same_summaries(a, made((None, 2.0, 1.0, 1.5001), ("x", None, None, None)))
    assert not benchmark.same_summaries(a, made((None, 2.0, 1.0, 1.5)))
    assert not benchmark.same_summaries(a, made((None, 2.0, 1.0, 1.5), ("x", None, None, float("inf"))))
