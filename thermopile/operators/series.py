"""Readings over time: means by calendar month, daily series without gaps, records.

Readings are first reduced to one row for each exact spelling and step of the
result (month, day or temperature). Names are folded and windows run on those
rows, so neither grows with the number of readings of a city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermopile.functions.values import finite_or_null
from thermopile.operators.stations import station_keys, with_city_key
from thermopile.sources.tables import MONTHS


def _valid(readings: DataFrame) -> DataFrame:
    return readings.where(finite_or_null("temp").isNotNull())


def _means_per(readings: DataFrame, step: str) -> DataFrame:
    """Mean ``temp`` and number of valid readings for each city key and value of ``step``."""
    spellings = _valid(readings).groupBy("city", step).agg(F.sum("temp").alias("total"), F.count("temp").alias("n"))
    return (with_city_key(spellings).where(F.col("city_key").isNotNull()).groupBy("city_key", step)
            .agg((F.sum("total") / F.sum("n")).alias("temp"), F.sum("n").alias("n_valid")))


def observed_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """The station table as the readings tell it: a mean for each calendar month and for the year.

    Stations without readings in every month are left out. The year is the
    mean of its months, so a month with many readings weighs no more.
    """
    means = _means_per(readings.withColumn("month", F.month("read_at")), "month")
    months = means.groupBy("city_key").agg(
        *[F.max(F.when(F.col("month") == k + 1, F.col("temp"))).alias(name) for k, name in enumerate(MONTHS)])
    complete = months.dropna(subset=MONTHS)
    year = sum((F.col(name) for name in MONTHS[1:]), F.col(MONTHS[0])) / len(MONTHS)
    places = station_keys(stations).select("Country", "City", "city_key")
    return places.join(complete, "city_key").select("Country", "City", *MONTHS, year.alias("Year"))


def daily_series(readings: DataFrame) -> DataFrame:
    """One mean temperature per city and day, from its first to its last day with readings.

    Days without readings have ``n_valid`` 0 and a value on the straight line
    between the nearest days that have some.
    """
    days = _means_per(readings.withColumn("day", F.col("read_at").cast("date")), "day")
    in_time = Window.partitionBy("city_key").orderBy("day")
    gaps = days.select("*", F.lead("temp").over(in_time).alias("_next"),
                       F.coalesce(F.date_diff(F.lead("day").over(in_time), "day"), F.lit(1)).alias("_gap"))
    filled = gaps.withColumn("_step", F.explode(F.sequence(F.lit(0), F.col("_gap") - 1)))
    known = F.col("_step") == 0
    between = F.col("temp") + (F.col("_next") - F.col("temp")) * (F.col("_step") / F.col("_gap"))
    return filled.select("city_key", F.date_add("day", F.col("_step")).alias("day"),
                         F.when(known, F.col("temp")).otherwise(between).alias("temp"),
                         F.when(known, F.col("n_valid")).otherwise(0).alias("n_valid"))


def record_log(readings: DataFrame) -> DataFrame:
    """Every record high and low of each city in the order they were set, with the one each broke.

    A temperature can only set a record when a city first reaches it, so one
    row per city and temperature is enough. Equalling a record is none.
    """
    first = F.min("read_at").alias("read_at")
    spellings = _valid(readings).groupBy("city", "temp").agg(first)
    reached = with_city_key(spellings).where(F.col("city_key").isNotNull()).groupBy("city_key", "temp").agg(first)
    kinds = F.array(F.struct(F.lit("high").alias("kind"), F.col("temp").alias("_rank")),
                    F.struct(F.lit("low").alias("kind"), (-F.col("temp")).alias("_rank")))
    in_time = Window.partitionBy("city_key", "kind").orderBy("read_at", F.desc("_rank"))
    best = F.max("_rank").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    records = (reached.select("*", F.inline(kinds)).withColumn("_best", best)
               .where(F.col("_best").isNull() | (F.col("_rank") > F.col("_best"))))
    return records.select("city_key", "kind", "read_at", "temp", F.lag("temp").over(in_time).alias("previous_temp"),
                          F.lag("read_at").over(in_time).alias("previous_at"))
