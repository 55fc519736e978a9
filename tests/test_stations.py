"""Station jobs and name matching against reference SQL, plus key laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import check_against_sql
from thermopile.functions.keys import city_key
from thermopile.plans import stations as P

CASES = [
    (P.normalized_city_summary, P.NORMALIZED_CITY_SUMMARY_SQL),
    (P.city_spelling_variants, P.CITY_SPELLING_VARIANTS_SQL),
    (P.unmatched_observation_cities, P.UNMATCHED_OBSERVATION_CITIES_SQL),
    (P.stations_without_readings, P.STATIONS_WITHOUT_READINGS_SQL),
    (P.observed_vs_station_normal, P.OBSERVED_VS_STATION_NORMAL_SQL),
    (P.country_temperature_summary, P.COUNTRY_TEMPERATURE_SUMMARY_SQL),
    (P.country_city_rollup, P.COUNTRY_CITY_ROLLUP_SQL),
    (P.temperature_anomaly_flags, P.TEMPERATURE_ANOMALY_FLAGS_SQL),
    (P.duplicate_station_names, P.DUPLICATE_STATION_NAMES_SQL),
    (P.station_months_long, P.STATION_MONTHS_LONG_SQL),
    (P.station_profile_extremes, P.STATION_PROFILE_EXTREMES_SQL),
    (P.station_year_consistency, P.STATION_YEAR_CONSISTENCY_SQL),
    (P.monthly_departure_from_normal, P.MONTHLY_DEPARTURE_FROM_NORMAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    check_against_sql(job(spark, data_dir), sql, data_dir)


def test_city_key_folds_case_space_and_unicode_form(spark):
    names = [("Zürich",), (" zürich ",), ("ZÜRICH",), ("   ",), (None,), ("Oslo",)]
    df = spark.createDataFrame(names, "city STRING")
    keys = [r.k for r in df.select(city_key(F.col("city")).alias("k")).collect()]
    assert keys == ["zürich", "zürich", "zürich", None, None, "oslo"]


def _subtree(lines: list[str], i: int) -> list[str]:
    depth = len(lines[i]) - len(lines[i].lstrip(" :+-"))
    out = []
    for line in lines[i + 1:]:
        if len(line) - len(line.lstrip(" :+-")) <= depth:
            break
        out.append(line)
    return out


@pytest.mark.parametrize("job", [P.country_temperature_summary, P.normalized_city_summary,
                                 P.observed_vs_station_normal],
                         ids=["country", "normalized", "observed"])
def test_city_key_runs_on_aggregated_spellings(spark, data_dir, job):
    plan = job(spark, data_dir)._jdf.queryExecution().executedPlan().toString().splitlines()
    udf_nodes = [i for i, line in enumerate(plan) if "ArrowEvalPython" in line]
    assert udf_nodes
    for i in udf_nodes:
        below = [line for line in _subtree(plan, i) if "HashAggregate" in line or "FileScan" in line]
        if any("observations" in line for line in below):
            assert "HashAggregate" in below[0], "\n".join(plan)
