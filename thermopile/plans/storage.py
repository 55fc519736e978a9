"""Storage jobs: text round trips, chunk files, restartable rebuilds, keyed layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermopile.operators.buckets import deal_to_buckets
from thermopile.operators.rebuild import current_build, rebuild_by_chunk
from thermopile.operators.round_trip import compare_modes
from thermopile.session import new_work_path
from thermopile.sources import text_files
from thermopile.sources.tables import SCHEMAS, read_table

READINGS_SCHEMA = "chunk BIGINT, city STRING, temp DOUBLE"


def station_csv_round_trip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The station table written as headed CSV and read back with declared types."""
    target = path or new_work_path(spark, "station_csv")
    text_files.write_csv(read_table(spark, data_dir, "station_climate"), target)
    return text_files.read_csv(spark, target, SCHEMAS["station_climate"])


def station_round_trip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station table against its CSV round trip in identical, equal and equivalent modes."""
    original = read_table(spark, data_dir, "station_climate")
    copy = station_csv_round_trip(spark, data_dir)
    rows = compare_modes(original, copy)
    return spark.createDataFrame(rows, "mode STRING, matches BOOLEAN, unmatched_rows BIGINT")


def write_measurement_chunks(spark: SparkSession, data_dir: str, chunk_size: int = 1_000_000,
                             path: str | None = None) -> DataFrame:
    """Readings written as headerless ``city;temp`` files of at most ``chunk_size`` lines, read back."""
    target = path or new_work_path(spark, "measurement_chunks")
    text_files.write_chunk_files(read_table(spark, data_dir, "observations"), target, chunk_size)
    return text_files.read_chunk_files(spark, target)


def append_chunks_idempotent(spark: SparkSession, data_dir: str, path: str | None = None,
                             stop_after: int | None = None) -> DataFrame:
    """Rebuild a readings dataset chunk by chunk, safely restartable.

    See :func:`thermopile.operators.rebuild.rebuild_by_chunk`. Returns what the
    target holds: after a stop, that is still the build before.
    """
    target = path or new_work_path(spark, "chunk_rebuild")
    readings = read_table(spark, data_dir, "observations").select("chunk", "city", "temp")
    rebuild_by_chunk(readings, target, "chunk", stop_after)
    current = current_build(spark, target, READINGS_SCHEMA)
    return readings.limit(0) if current is None else current.select("chunk", "city", "temp")


def bucketed_city_layout(spark: SparkSession, data_dir: str, buckets: int = 64,
                         table: str | None = None, path: str | None = None) -> DataFrame:
    """The readings stored bucketed and sorted by city, read back as a table.

    Later per-city aggregations and joins on city read the buckets directly
    and plan no exchange.
    """
    name = table or ("readings_by_city_" + new_work_path(spark, "x").rsplit("/", 1)[-1][:12])
    location = path or new_work_path(spark, "bucketed_city_layout")
    dealt = deal_to_buckets(read_table(spark, data_dir, "observations"), "city", buckets)
    (dealt.write.mode("overwrite")
     .bucketBy(buckets, "city").sortBy("city").option("path", location).saveAsTable(name))
    return spark.table(name).select("chunk", "city", "temp")
