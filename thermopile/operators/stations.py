"""Station-table helpers: normalized keys, attribution of readings, month profiles.

Readings refer to stations by name. Names are folded to a normalized key
(see :mod:`thermopile.functions.keys`) on the distinct spellings only: the
readings are first reduced to one summary row per exact spelling, the key is
computed on those rows, and everything that needs the key works from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopile.functions.keys import city_key
from thermopile.functions.values import month_of, nan_to_null, strip_spaces
from thermopile.sources.tables import MONTHS


def spelling_stats(readings: DataFrame, key: str = "city", value: str = "temp") -> DataFrame:
    """One mergeable summary row per exact city spelling (null included)."""
    v = nan_to_null(F.col(value))
    return readings.groupBy(key).agg(
        F.max(v).alias("high"), F.min(v).alias("low"), F.sum(v).alias("total"),
        F.count(F.lit(1)).alias("n"), F.count(v).alias("n_valid"))


def with_city_key(df: DataFrame, name: str = "city", out: str = "city_key") -> DataFrame:
    return df.withColumn(out, city_key(F.col(name)))


def merged_stats() -> list:
    """Aggregates that merge spelling summaries (sum-based mean)."""
    return [F.max("high").alias("high"), F.min("low").alias("low"),
            F.try_divide(F.sum("total"), F.sum("n_valid")).alias("avg"),
            F.sum("n").alias("n"), F.sum("n_valid").alias("n_valid")]


def station_keys(stations: DataFrame) -> DataFrame:
    """Station rows with their normalized key ``city_key``."""
    return with_city_key(stations, "City")


def unambiguous_country(stations: DataFrame) -> DataFrame:
    """(city_key, Country) for keys whose station rows all lie in one country."""
    return (station_keys(stations).where(F.col("city_key").isNotNull())
            .groupBy("city_key")
            .agg(F.count_distinct("Country").alias("_countries"), F.min("Country").alias("Country"))
            .where(F.col("_countries") == 1).select("city_key", "Country"))


def unambiguous_year(stations: DataFrame) -> DataFrame:
    """(city_key, Year) for keys whose station rows all share one Year."""
    return (station_keys(stations).where(F.col("city_key").isNotNull())
            .groupBy("city_key")
            .agg(F.count_distinct("Year").alias("_years"), F.min("Year").alias("Year"))
            .where(F.col("_years") == 1).select("city_key", "Year"))


def months_long(stations: DataFrame) -> DataFrame:
    """One row per station and non-missing month: month name, number and value."""
    months = F.array(*[F.struct(F.lit(m).alias("month"), F.lit(i + 1).alias("month_no"),
                                F.col(m).alias("temp")) for i, m in enumerate(MONTHS)])
    return (stations.select("Country", "City", F.inline(months))
            .where(F.col("temp").isNotNull())
            .select("Country", "City", "month", F.col("month_no").cast("int"), "temp"))


def profile_extremes(stations: DataFrame) -> DataFrame:
    """Warmest and coldest month (earlier month on ties) and the seasonal amplitude."""
    hi = F.greatest(*[F.col(m) for m in MONTHS])
    lo = F.least(*[F.col(m) for m in MONTHS])
    warmest = F.coalesce(*[F.when(F.col(m) == F.col("_hi"), F.lit(m)) for m in MONTHS])
    coldest = F.coalesce(*[F.when(F.col(m) == F.col("_lo"), F.lit(m)) for m in MONTHS])
    return (stations.select("*", hi.alias("_hi"), lo.alias("_lo"))
            .where(F.col("_hi").isNotNull())
            .select("Country", "City", warmest.alias("warmest"), coldest.alias("coldest"),
                    (F.col("_hi") - F.col("_lo")).alias("amplitude")))


def year_consistency(stations: DataFrame, tolerance: float = 0.0501) -> DataFrame:
    """Stations whose annual mean differs from the mean of their months by more than ``tolerance``."""
    all_present = F.col(MONTHS[0]).isNotNull()
    for m in MONTHS[1:]:
        all_present = all_present & F.col(m).isNotNull()
    complete = stations.where(all_present)
    total = F.col(MONTHS[0])
    for m in MONTHS[1:]:
        total = total + F.col(m)
    month_mean = total / F.lit(12.0)
    return (complete.select("Country", "City", "Year", month_mean.alias("month_mean"))
            .withColumn("diff", F.col("Year") - F.col("month_mean"))
            .where(F.abs(F.col("diff")) > F.lit(tolerance)))


def duplicate_names(stations: DataFrame) -> DataFrame:
    """Trimmed city names on two or more station rows, with their countries in byte order."""
    return (stations.select(strip_spaces(F.col("City")).alias("City"), "Country")
            .groupBy("City")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_set("Country")).alias("countries"))
            .where(F.col("n_rows") >= 2))


def monthly_departures(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Observed mean of every station and calendar month against the station's normal for it.

    Readings are reduced to one row per month and exact spelling before names
    are folded, so each key meets the stations with few rows.
    """
    valid = readings.where(nan_to_null(F.col("temp")).isNotNull())
    spellings = (valid.groupBy(month_of("read_at").alias("month"), "city")
                 .agg(F.sum("temp").alias("total"), F.count("temp").alias("n")))
    observed = (with_city_key(spellings).where(F.col("city_key").isNotNull()).groupBy("month", "city_key")
                .agg((F.sum("total") / F.sum("n")).alias("observed"), F.sum("n").alias("n_valid")))
    normal = F.get(F.array(*MONTHS), F.month("month") - 1)
    return (observed.join(station_keys(stations), "city_key")
            .select("month", "Country", "City", normal.alias("normal"), "observed",
                    (F.col("observed") - normal).alias("departure"), "n_valid"))


# Names that one row of a lookup block holds.
BLOCK_NAMES = 512


def nearest_names(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """Each row of ``unknown`` with the name in ``known`` at the smallest edit distance.

    Both have ``city_key``, in ``known`` without repeats. Every unknown name is
    compared with every known one, block by block, and keeps only the best of
    a block. Adds ``suggestion`` (on a tie the first in byte order), its
    ``distance`` in code points and the number of ``candidates`` at it.
    """
    blocks = max(1, -(-known.count() // BLOCK_NAMES))
    lookup = (known.groupBy(F.pmod(F.xxhash64("city_key"), F.lit(blocks)).cast("int").alias("_block"))
              .agg(F.collect_list("city_key").alias("_names")))
    asked = unknown.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    distances = F.transform("_names", lambda name: F.struct(F.levenshtein("city_key", name).alias("distance"), name.alias("name")))
    compared = asked.join(lookup, "_block", "left").withColumn("_all", distances).withColumn("_best", F.array_min("_all"))
    ties = F.size(F.filter("_all", lambda x: x["distance"] == F.col("_best.distance")))
    per_distance = (compared.select(*unknown.columns, "_best", F.when(F.col("_best").isNull(), 0).otherwise(ties).alias("_ties"))
                    .groupBy(*unknown.columns, "_best.distance").agg(F.min("_best.name").alias("name"), F.sum("_ties").alias("ties")))
    best = F.min_by(F.struct("name", "distance", "ties"), F.coalesce("distance", F.lit(2**31 - 1)))
    return per_distance.groupBy(*unknown.columns).agg(best.alias("_best")).select(
        *unknown.columns, F.col("_best.name").alias("suggestion"), F.col("_best.distance").alias("distance"),
        F.col("_best.ties").alias("candidates"))
