"""Generation, resampling, sketches and clustering jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopile.operators import generate, sketches
from thermopile.operators.clusters import climate_clusters
from thermopile.operators.joins import stage
from thermopile.operators.partials import chunk_partials, merge_partials
from thermopile.plans.pages import clean_station_pages
from thermopile.session import new_work_path
from thermopile.sources.text_files import read_numbered_chunks, write_numbered_chunks
from thermopile.sources.tables import read_table


def generate_measurements(spark: SparkSession, data_dir: str, n: int = 1_000_000,
                          sd: float = 10.0, seed: int = 123) -> DataFrame:
    """``n`` reproducible readings: random station, Normal(annual mean, sd), one decimal."""
    stations = read_table(spark, data_dir, "station_climate")
    return generate.generate_from_dimension(spark, stations, n, sd, seed)


def resample_measurements(spark: SparkSession, data_dir: str, n: int = 1_000_000,
                          seed: int = 123) -> DataFrame:
    """Exactly ``n`` readings drawn uniformly with replacement, reproducibly."""
    readings = read_table(spark, data_dir, "observations")
    return generate.resample_rows(spark, readings, n, seed, ["chunk", "city", "temp"])


def repeat_to_target_size(spark: SparkSession, data_dir: str, target: int | None = None) -> DataFrame:
    """The readings repeated whole floor(target / N) times (default target: 10 N)."""
    readings = read_table(spark, data_dir, "observations")
    rows = readings.count()
    if rows == 0:
        return readings
    goal = 10 * rows if target is None else target
    return generate.repeat_rows(readings, goal // rows)


def approx_city_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of temperature per city with bounded rank error."""
    return sketches.approx_quartiles(read_table(spark, data_dir, "observations"), accuracy=accuracy)


def approx_distinct_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct city spellings per chunk, with the exact row count."""
    return sketches.approx_distinct_per(read_table(spark, data_dir, "observations"))


def heavy_hitter_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities holding a large share of all readings, with approximate counts."""
    return sketches.heavy_hitters(read_table(spark, data_dir, "observations"))


def bootstrap_city_mean_interval(spark: SparkSession, data_dir: str, resamples: int = 1000,
                                 seed: int = 123) -> DataFrame:
    """Bootstrap 95% confidence interval of the mean temperature per city."""
    return sketches.bootstrap_mean_interval(read_table(spark, data_dir, "observations"),
                                            resamples=resamples, seed=seed)


def station_climate_clusters(spark: SparkSession, data_dir: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Stations grouped into climate types by k-means on their monthly means."""
    return climate_clusters(read_table(spark, data_dir, "station_climate"), k=k, seed=seed)


def simulated_readings_end_to_end(spark: SparkSession, data_dir: str, n: int = 1_000_000, files: int = 100,
                                  sd: float = 10.0, seed: int = 123) -> DataFrame:
    """A rehearsal of the whole chain, from stored pages over chunk files to merged summaries.

    Readings are numbered, and each chunk holds a run of numbers, so few tasks
    write to the same chunk.
    """
    clean = clean_station_pages(spark, data_dir).select("City", "Year")
    stations = stage(spark, clean.where(~F.col("City").rlike(r'[;"\n\r]')), "simulated_stations")
    readings = generate.generate_from_dimension(spark, stations, n, sd, seed, keep_id=True)
    if n > 0 and not stations.isEmpty():
        path = new_work_path(spark, "simulated_chunks")
        chunk = F.floor(F.col("id") * files / F.lit(n)).cast("bigint") + 1
        write_numbered_chunks(readings.withColumn("chunk", chunk), path)
        readings = read_numbered_chunks(spark, path)
    else:
        readings = readings.withColumn("chunk_file", F.lit(""))
    return merge_partials(chunk_partials(readings, "chunk_file")).drop("n_valid")
