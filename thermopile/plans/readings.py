"""Jobs over the typed readings table ``observations`` (chunk, city, temp).

Cities are compared as exact stored strings unless a job says it folds
spelling variants; NaN temperatures count as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopile.functions.values import month_of
from thermopile.operators import summary
from thermopile.operators.apply import partition_partials
from thermopile.sources.tables import read_table

# Reference SQL (DuckDB dialect) stating what each job returns; tests run it
# over the same tables registered as views and compare.
_CLEAN_OBSERVATIONS = (
    "SELECT chunk, city, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp FROM observations"
)

CITY_TEMPERATURE_SUMMARY_SQL = f"""
SELECT city, max(temp) AS high, min(temp) AS low, avg(temp) AS avg
FROM ({_CLEAN_OBSERVATIONS}) GROUP BY city
"""

CITY_SUMMARY_WITH_COUNT_SQL = f"""
SELECT city, max(temp) AS high, min(temp) AS low, avg(temp) AS avg,
       count(*) AS n, count(temp) AS n_valid
FROM ({_CLEAN_OBSERVATIONS}) GROUP BY city
"""

EXACT_DECIMAL_CITY_SUMMARY_SQL = f"""
SELECT city, max(temp) AS high, min(temp) AS low,
       CAST(sum(CAST(round(temp * 10) AS BIGINT)) AS DOUBLE) / (10.0 * count(temp)) AS avg,
       count(*) AS n, count(temp) AS n_valid
FROM ({_CLEAN_OBSERVATIONS}) GROUP BY city
"""

CITY_TOTAL_MIN_MAX_SQL = f"""
SELECT city, sum(temp) AS total, min(temp) AS low, max(temp) AS high
FROM ({_CLEAN_OBSERVATIONS}) GROUP BY city
"""

CITY_ROW_COUNTS_SQL = "SELECT city, count(*) AS n FROM observations GROUP BY city"

CITY_SHARE_OF_READINGS_SQL = """
SELECT city, count(*) AS n, count(*) / (SELECT count(*) FROM observations) AS share
FROM observations GROUP BY city
"""

CITY_SPREAD_STATS_SQL = f"""
SELECT city, count(temp) AS n_valid,
       CASE WHEN count(temp) >= 2 THEN stddev_samp(temp) END AS sd,
       max(temp) - min(temp) AS temp_range
FROM ({_CLEAN_OBSERVATIONS}) GROUP BY city
"""

CITY_QUARTILE_SUMMARY_SQL = f"""
SELECT city, min(temp) AS low, quantile_cont(temp, 0.25) AS q1,
       quantile_cont(temp, 0.5) AS median, avg(temp) AS avg,
       quantile_cont(temp, 0.75) AS q3, max(temp) AS high, count(temp) AS n_valid
FROM ({_CLEAN_OBSERVATIONS}) GROUP BY city
"""

SORTED_CITY_SUMMARY_SQL = f"""
SELECT row_number() OVER (ORDER BY encode(city) ASC NULLS LAST) AS pos, *
FROM (SELECT city, max(temp) AS high, min(temp) AS low, avg(temp) AS avg
      FROM ({_CLEAN_OBSERVATIONS}) GROUP BY city)
"""

DISTINCT_CITY_NAMES_SQL = "SELECT DISTINCT city FROM observations"

TOP_CITIES_BY_READINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, encode(city)) AS INTEGER) AS rank, city, n
FROM (SELECT city, count(*) AS n FROM observations WHERE city IS NOT NULL GROUP BY city)
QUALIFY rank <= 10
"""

PER_CHUNK_CITY_COVERAGE_SQL = f"""
SELECT chunk, count(*) AS rows, count(temp) AS valid,
       count(*) FILTER (WHERE city IS NULL) AS null_city, count(DISTINCT city) AS cities
FROM ({_CLEAN_OBSERVATIONS}) GROUP BY chunk
"""

CITY_TEMPERATURE_HISTOGRAM_SQL = f"""
SELECT city, CAST(5 * floor(temp / 5) AS DOUBLE) AS bin_low, count(*) AS n
FROM ({_CLEAN_OBSERVATIONS}) WHERE city IS NOT NULL AND temp IS NOT NULL
GROUP BY ALL
"""

TOP_READINGS_PER_CITY_SQL = f"""
SELECT city, CAST(rank AS INTEGER) AS rank, temp, n FROM (
  SELECT city, temp, count(*) AS n,
         row_number() OVER (PARTITION BY city ORDER BY temp DESC) AS rank
  FROM ({_CLEAN_OBSERVATIONS}) WHERE temp IS NOT NULL GROUP BY city, temp)
WHERE rank <= 3
"""


CITY_TEMPERATURE_SUMMARY_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', read_at) AS DATE) AS month, city, max(t) AS high, min(t) AS low,
       avg(t) AS avg, count(*) AS n, count(t) AS n_valid
FROM (SELECT read_at, city, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS t FROM timed_readings)
GROUP BY 1, 2
"""


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def city_temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum, minimum and mean temperature per city over all readings."""
    return summary.city_summary(observations(spark, data_dir))


def city_summary_with_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city summary plus row count ``n`` and non-missing count ``n_valid``, one pass."""
    return summary.city_summary(observations(spark, data_dir), with_counts=True)


def exact_decimal_city_summary(spark: SparkSession, data_dir: str, decimals: int = 1) -> DataFrame:
    """City summary whose mean comes from an exact scaled-integer sum."""
    return summary.exact_decimal_summary(observations(spark, data_dir), decimals=decimals)


def city_total_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum (``total``), minimum and maximum temperature per city."""
    return summary.total_min_max(observations(spark, data_dir))


def city_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per city, missing temperatures included."""
    return summary.row_counts(observations(spark, data_dir))


def city_share_of_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's readings and their share of all readings, to expose skew."""
    return summary.share_of_rows(observations(spark, data_dir))


def city_spread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation and range of temperatures per city."""
    return summary.spread_stats(observations(spark, data_dir))


def city_quartile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, exact quartiles, mean, maximum and count per city."""
    return summary.quartile_summary(observations(spark, data_dir))


def sorted_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city summary with its position in ascending byte order of the city."""
    return summary.sorted_summary(observations(spark, data_dir))


def distinct_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct city spellings present in the readings."""
    return observations(spark, data_dir).select("city").distinct()


def top_cities_by_readings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` cities with the most readings, ranked."""
    return summary.top_keys_by_rows(observations(spark, data_dir), k=k)


def per_chunk_city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chunk: readings, valid temperatures, unnamed readings and distinct cities."""
    return summary.chunk_coverage(observations(spark, data_dir))


def city_temperature_histogram(spark: SparkSession, data_dir: str, width: float = 5.0) -> DataFrame:
    """Readings per city in fixed-width temperature bins."""
    return summary.histogram(observations(spark, data_dir), width=width)


def top_readings_per_city(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three highest distinct temperatures of each city and their counts."""
    return summary.top_values_per_key(observations(spark, data_dir), k=k)


# The flagship as Spark SQL text over a registered view.
CITY_SUMMARY_SPARK_SQL = """
SELECT city,
       max(nanvl(temp, CAST(NULL AS DOUBLE))) AS high,
       min(nanvl(temp, CAST(NULL AS DOUBLE))) AS low,
       avg(nanvl(temp, CAST(NULL AS DOUBLE))) AS avg
FROM {view} GROUP BY city
"""


def city_temperature_summary_sql(spark: SparkSession, data_dir: str,
                                 view: str = "observations") -> DataFrame:
    """The flagship summary written in Spark SQL over a temporary view of the readings.

    It plans to the same aggregate as the DataFrame form.
    """
    observations(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(CITY_SUMMARY_SPARK_SQL.format(view=view))


def partition_partial_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """City summary with counts from per-partition Arrow partials merged by city.

    Each task summarizes its own rows with Arrow compute (a user function per
    partition); the partials are then merged like stored partial summaries.
    """
    parts = partition_partials(observations(spark, data_dir))
    return parts.groupBy("city").agg(
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.try_divide(F.sum("total"), F.sum("n_valid")).alias("avg"),
        F.sum("n").alias("n"), F.sum("n_valid").alias("n_valid"))


def city_temperature_summary_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary with counts per calendar month and city, to follow a city through the seasons."""
    readings = read_table(spark, data_dir, "timed_readings").withColumn("month", month_of("read_at"))
    return summary.city_summary(readings, ["month", "city"], with_counts=True)
