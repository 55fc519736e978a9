"""Jobs over readings with their time (``timed_readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermopile.operators import series
from thermopile.operators.joins import stage
from thermopile.plans.stations import key_sql
from thermopile.session import new_work_path
from thermopile.sources.tables import MONTHS, read_table
from thermopile.sources.text_files import write_csv

_VALID = f"""
SELECT * FROM (SELECT {key_sql('city')} AS city_key, read_at, temp FROM timed_readings)
WHERE city_key IS NOT NULL AND isfinite(temp)
"""

# Reference SQL (DuckDB).
STATION_TABLE_FROM_READINGS_SQL = f"""
WITH months AS (SELECT city_key, month(read_at) AS m, avg(temp) AS t FROM ({_VALID}) GROUP BY ALL),
cities AS (SELECT city_key, {', '.join(f'max(t) FILTER (WHERE m = {k + 1}) AS {name}' for k, name in enumerate(MONTHS))},
                  avg(t) AS Year FROM months GROUP BY city_key HAVING count(*) = 12)
SELECT s.Country, s.City, {', '.join(f'c.{name}' for name in [*MONTHS, 'Year'])}
FROM station_climate s JOIN cities c ON {key_sql('s.City')} = c.city_key
"""

DAILY_STATION_SERIES_SQL = f"""
WITH known AS (SELECT city_key, CAST(read_at AS DATE) AS day, avg(temp) AS temp, count(*) AS n FROM ({_VALID}) GROUP BY ALL),
days AS (SELECT city_key, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
         FROM known GROUP BY city_key),
near AS (SELECT d.city_key, d.day, a.day AS d0, a.temp AS t0, a.n, b.day AS d1, b.temp AS t1
         FROM days d ASOF JOIN known a ON d.city_key = a.city_key AND d.day >= a.day
         ASOF JOIN known b ON d.city_key = b.city_key AND d.day <= b.day)
SELECT city_key, day, CASE WHEN d0 = day THEN t0 ELSE t0 + (t1 - t0) * (day - d0) / (d1 - d0) END AS temp,
       CASE WHEN d0 = day THEN n ELSE 0 END AS n_valid
FROM near
"""

TEMPERATURE_RECORD_LOG_SQL = f"""
WITH moments AS (SELECT city_key, read_at, max(temp) AS top, min(temp) AS bottom FROM ({_VALID}) GROUP BY ALL),
so_far AS (SELECT *, max(top) OVER earlier AS highest, min(bottom) OVER earlier AS lowest FROM moments
           WINDOW earlier AS (PARTITION BY city_key ORDER BY read_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
records AS (
  SELECT city_key, 'high' AS kind, read_at, top AS temp FROM so_far WHERE highest IS NULL OR top > highest
  UNION ALL
  SELECT city_key, 'low', read_at, bottom FROM so_far WHERE lowest IS NULL OR bottom < lowest)
SELECT *, lag(temp) OVER before AS previous_temp, lag(read_at) OVER before AS previous_at FROM records
WINDOW before AS (PARTITION BY city_key, kind ORDER BY read_at)
"""


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "timed_readings")


def station_table_from_readings(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """A station table made from the readings alone, also written as one CSV file with a header."""
    table = series.observed_stations(_readings(spark, data_dir), read_table(spark, data_dir, "station_climate"))
    stored = stage(spark, table, "station_table_from_readings")
    # The table has at most one row per station, so one file can hold it.
    write_csv(stored.coalesce(1), csv_path or new_work_path(spark, "station_table_csv"))
    return stored


def daily_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """A daily temperature series per city without gaps; interpolated days have no valid readings."""
    return series.daily_series(_readings(spark, data_dir))


def temperature_record_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record high and low of each city, in the order they were set."""
    return series.record_log(_readings(spark, data_dir))
