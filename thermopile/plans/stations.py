"""Jobs over the station table and jobs that match readings to stations by name.

Readings match stations through the normalized city key: the name with
surrounding whitespace removed, NFC-normalized and lower-cased. The readings
are reduced to one summary row per exact spelling before any key is
computed, so the cost of keying and joining does not grow with the number of
readings, except for :func:`temperature_anomaly_flags`, which must return
readings and joins them to a checked-size mapping of spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopile.operators import stations as S
from thermopile.operators.joins import broadcast_if_small, stage
from thermopile.sources.tables import MONTHS, read_table


def key_sql(c: str) -> str:
    # DuckDB's lower() uses the simple case mapping; the full default mapping
    # lower-cases U+0130 (capital I with dot) to 'i' followed by U+0307.
    trimmed = rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
    folded = f"lower(replace(nfc_normalize({trimmed}), chr(304), 'i' || chr(775)))"
    return f"CASE WHEN {trimmed} = '' THEN NULL ELSE {folded} END"


_OBS_KEYED = f"""
SELECT chunk, city, {key_sql('city')} AS city_key,
       CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp
FROM observations
"""

# Reference SQL (DuckDB).
NORMALIZED_CITY_SUMMARY_SQL = f"""
SELECT city_key, max(temp) AS high, min(temp) AS low, avg(temp) AS avg,
       count(*) AS n, count(temp) AS n_valid
FROM ({_OBS_KEYED}) GROUP BY city_key
"""

CITY_SPELLING_VARIANTS_SQL = f"""
WITH s AS (SELECT city, any_value(city_key) AS city_key, count(*) AS n
           FROM ({_OBS_KEYED}) WHERE city IS NOT NULL GROUP BY city)
SELECT city, city_key, n, count(*) OVER (PARTITION BY city_key) AS spellings FROM s
"""

UNMATCHED_OBSERVATION_CITIES_SQL = f"""
WITH s AS (SELECT city, any_value(city_key) AS city_key, count(*) AS n
           FROM ({_OBS_KEYED}) GROUP BY city),
st AS (SELECT DISTINCT {key_sql('City')} AS k FROM station_climate)
SELECT city, n FROM s
WHERE city_key IS NULL OR city_key NOT IN (SELECT k FROM st WHERE k IS NOT NULL)
"""

STATIONS_WITHOUT_READINGS_SQL = f"""
SELECT Country, City, Year FROM station_climate
WHERE {key_sql('City')} IS NULL OR {key_sql('City')} NOT IN (
  SELECT DISTINCT city_key FROM ({_OBS_KEYED}) WHERE city_key IS NOT NULL)
"""

OBSERVED_VS_STATION_NORMAL_SQL = f"""
WITH g AS (SELECT city_key, avg(temp) AS avg, count(temp) AS n_valid
           FROM ({_OBS_KEYED}) GROUP BY city_key),
st AS (SELECT Country, City, Year, {key_sql('City')} AS k FROM station_climate)
SELECT g.city_key, st.Country, st.City, st.Year, g.avg AS obs_avg, g.avg - st.Year AS diff, g.n_valid
FROM g JOIN st ON g.city_key = st.k
"""

_COUNTRY_OF_KEY = f"""
SELECT {key_sql('City')} AS k, min(Country) AS Country FROM station_climate
GROUP BY 1 HAVING count(DISTINCT Country) = 1 AND k IS NOT NULL
"""

COUNTRY_TEMPERATURE_SUMMARY_SQL = f"""
SELECT sc.Country, max(o.temp) AS high, min(o.temp) AS low, avg(o.temp) AS avg,
       count(o.temp) AS n_valid, count(DISTINCT o.city_key) AS cities
FROM ({_OBS_KEYED}) o JOIN ({_COUNTRY_OF_KEY}) sc ON o.city_key = sc.k
GROUP BY sc.Country
"""

COUNTRY_CITY_ROLLUP_SQL = f"""
SELECT CASE grouping(sc.Country, o.city_key) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END
         AS level,
       sc.Country AS Country, o.city_key AS city_key, max(o.temp) AS high, min(o.temp) AS low,
       avg(o.temp) AS avg, count(o.temp) AS n_valid
FROM ({_OBS_KEYED}) o JOIN ({_COUNTRY_OF_KEY}) sc ON o.city_key = sc.k
GROUP BY ROLLUP (sc.Country, o.city_key)
"""

TEMPERATURE_ANOMALY_FLAGS_SQL = f"""
WITH sy AS (SELECT {key_sql('City')} AS k, min(Year) AS Year FROM station_climate
            GROUP BY 1 HAVING count(DISTINCT Year) = 1 AND k IS NOT NULL)
SELECT o.chunk, o.city, o.temp, sy.Year, (o.temp - sy.Year) / 10.0 AS z
FROM ({_OBS_KEYED}) o JOIN sy ON o.city_key = sy.k
WHERE o.temp IS NOT NULL AND abs((o.temp - sy.Year) / 10.0) > 3
"""

DUPLICATE_STATION_NAMES_SQL = r"""
SELECT regexp_replace(City, '^\s+|\s+$', '', 'g') AS City, count(*) AS n_rows,
       list_sort(list(DISTINCT Country)) AS countries
FROM station_climate GROUP BY 1 HAVING count(*) >= 2
"""

_MONTH_VALUES = ", ".join(f"('{m}', {i + 1})" for i, m in enumerate(MONTHS))

STATION_MONTHS_LONG_SQL = f"""
SELECT Country, City, month, CAST(m.month_no AS INTEGER) AS month_no, temp
FROM (UNPIVOT (SELECT Country, City, {", ".join(MONTHS)} FROM station_climate)
      ON {", ".join(MONTHS)} INTO NAME month VALUE temp) u
JOIN (VALUES {_MONTH_VALUES}) m(mname, month_no) ON u.month = m.mname
"""

_GREATEST = f"greatest({', '.join(MONTHS)})"
_LEAST = f"least({', '.join(MONTHS)})"

STATION_PROFILE_EXTREMES_SQL = f"""
SELECT Country, City,
       CASE {_GREATEST} {" ".join(f"WHEN {m} THEN '{m}'" for m in MONTHS)} END AS warmest,
       CASE {_LEAST} {" ".join(f"WHEN {m} THEN '{m}'" for m in MONTHS)} END AS coldest,
       {_GREATEST} - {_LEAST} AS amplitude
FROM station_climate WHERE {_GREATEST} IS NOT NULL
"""

_MONTH_SUM = " + ".join(MONTHS)

STATION_YEAR_CONSISTENCY_SQL = f"""
SELECT Country, City, Year, ({_MONTH_SUM}) / 12.0 AS month_mean,
       Year - ({_MONTH_SUM}) / 12.0 AS diff
FROM station_climate
WHERE {" AND ".join(f"{m} IS NOT NULL" for m in MONTHS)}
  AND abs(Year - ({_MONTH_SUM}) / 12.0) > 0.0501
"""


MONTHLY_DEPARTURE_FROM_NORMAL_SQL = f"""
WITH r AS (
  SELECT CAST(date_trunc('month', read_at) AS DATE) AS month, {key_sql('city')} AS k, temp
  FROM timed_readings WHERE temp IS NOT NULL AND NOT isnan(temp)),
o AS (SELECT month, k, avg(temp) AS observed, count(*) AS n_valid FROM r WHERE k IS NOT NULL GROUP BY month, k),
s AS (SELECT *, {key_sql('City')} AS k, [{", ".join(MONTHS)}] AS normals FROM station_climate)
SELECT month, Country, City, normals[month(month)] AS normal, observed,
       observed - normals[month(month)] AS departure, n_valid
FROM o JOIN s USING (k)
"""


def _observations(spark, data_dir):
    return read_table(spark, data_dir, "observations")


def _stations(spark, data_dir):
    return read_table(spark, data_dir, "station_climate")


def _keyed_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact spelling: summary stats and normalized key."""
    return S.with_city_key(S.spelling_stats(_observations(spark, data_dir)))


def normalized_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-city summary after folding spelling variants (case, whitespace, Unicode form)."""
    return (_keyed_spellings(spark, data_dir).groupBy("city_key")
            .agg(*S.merged_stats()))


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw spelling with its key, readings and the number of spellings sharing the key."""
    spellings = _keyed_spellings(spark, data_dir).where(F.col("city").isNotNull())
    per_key = (spellings.groupBy("city_key").agg(F.count(F.lit(1)).alias("spellings"))
               .withColumnRenamed("city_key", "_key"))
    return (spellings.join(per_key, F.col("city_key").eqNullSafe(F.col("_key")))
            .select("city", "city_key", "n", "spellings"))


def _station_key_set(spark, data_dir) -> DataFrame:
    return (S.station_keys(_stations(spark, data_dir)).where(F.col("city_key").isNotNull())
            .select("city_key").distinct())


def unmatched_observation_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of readings whose key matches no station (or is null), with counts."""
    spellings = _keyed_spellings(spark, data_dir)
    return (spellings.join(_station_key_set(spark, data_dir), "city_key", "left_anti")
            .select("city", "n"))


def stations_without_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station rows whose key no reading refers to."""
    observed = (_keyed_spellings(spark, data_dir).where(F.col("city_key").isNotNull())
                .select("city_key").distinct())
    return (S.station_keys(_stations(spark, data_dir))
            .join(observed, "city_key", "left_anti")
            .select("Country", "City", "Year"))


def observed_vs_station_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed mean per normalized city against each matching station's annual mean."""
    observed = normalized_city_summary(spark, data_dir).where(F.col("city_key").isNotNull())
    stations = S.station_keys(_stations(spark, data_dir)).select("city_key", "Country", "City", "Year")
    return (observed.join(stations, "city_key")
            .select("city_key", "Country", "City", "Year", F.col("avg").alias("obs_avg"),
                    (F.col("avg") - F.col("Year")).alias("diff"), "n_valid"))


def _attributed(spark, data_dir) -> DataFrame:
    spellings = _keyed_spellings(spark, data_dir).where(F.col("city_key").isNotNull())
    return spellings.join(S.unambiguous_country(_stations(spark, data_dir)), "city_key")


def country_temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum, minimum and mean per country; readings attributed through the station table."""
    return (_attributed(spark, data_dir).groupBy("Country")
            .agg(F.max("high").alias("high"), F.min("low").alias("low"),
                 F.try_divide(F.sum("total"), F.sum("n_valid")).alias("avg"),
                 F.sum("n_valid").alias("n_valid"),
                 F.count_distinct("city_key").alias("cities")))


def country_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary per (country, city) with country subtotals and a grand total."""
    rolled = (_attributed(spark, data_dir).rollup("Country", "city_key")
              .agg(F.max("high").alias("high"), F.min("low").alias("low"),
                   F.try_divide(F.sum("total"), F.sum("n_valid")).alias("avg"),
                   F.sum("n_valid").alias("n_valid"),
                   F.grouping_id().alias("_g")))
    level = F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "country").otherwise("all")
    return rolled.select(level.alias("level"), "Country", "city_key", "high", "low", "avg", "n_valid")


def temperature_anomaly_flags(spark: SparkSession, data_dir: str, sd: float = 10.0) -> DataFrame:
    """Readings more than three ``sd`` away from their station's annual mean.

    The mapping from exact spelling to annual mean is small (one row per
    spelling that matches a station with a single Year). It is written once
    and broadcast when its checked size allows; otherwise the join shuffles.
    """
    spelling_year = (_keyed_spellings(spark, data_dir).where(F.col("city_key").isNotNull())
                     .join(S.unambiguous_year(_stations(spark, data_dir)), "city_key")
                     .select("city", "Year"))
    mapping = broadcast_if_small(stage(spark, spelling_year, "spelling_year"))
    temp = F.nanvl(F.col("temp"), F.lit(None).cast("double"))
    readings = _observations(spark, data_dir).where(temp.isNotNull())
    z = (F.col("temp") - F.col("Year")) / F.lit(float(sd))
    return (readings.join(mapping, "city")
            .select("chunk", "city", "temp", "Year", z.alias("z"))
            .where(F.abs(F.col("z")) > 3))


def duplicate_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed city names on more than one station row, with their countries."""
    return S.duplicate_names(_stations(spark, data_dir))


def station_months_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station table as one row per station and non-missing month."""
    return S.months_long(_stations(spark, data_dir))


def station_profile_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warmest and coldest month of each station and its seasonal amplitude."""
    return S.profile_extremes(_stations(spark, data_dir))


def station_year_consistency(spark: SparkSession, data_dir: str, tolerance: float = 0.0501) -> DataFrame:
    """Stations whose published annual mean disagrees with the mean of their months."""
    return S.year_consistency(_stations(spark, data_dir), tolerance)


def monthly_departure_from_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each station's months lay from the published normals, to find unusual ones."""
    return S.monthly_departures(read_table(spark, data_dir, "timed_readings"), _stations(spark, data_dir))


def suggested_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city name in the readings that no station carries, the station with the most similar name."""
    keys = S.station_keys(_stations(spark, data_dir)).where(F.col("city_key").isNotNull()).select("city_key").distinct()
    stations = stage(spark, keys, "station_keys")
    spellings = _keyed_spellings(spark, data_dir).where(F.col("city_key").isNotNull())
    unknown = spellings.groupBy("city_key").agg(F.sum("n").alias("n")).join(stations, "city_key", "left_anti")
    return S.nearest_names(unknown, stations)
