"""Streaming jobs over arriving chunk-file lines and arriving partial summaries.

Each job is started with a checkpoint folder that keeps the source progress
and the operator state (seen lines, current partials). A
stopped job restarted with the same checkpoint resumes where it stopped:
nothing is lost and nothing is counted twice. Results are written through
:mod:`thermopile.streaming.update_log`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermopile.operators.partials import merge_partials
from thermopile.sources import lines as L
from thermopile.sources.tables import SCHEMAS
from thermopile.streaming.seen_lines import drop_seen_lines
from thermopile.streaming.update_log import Merge, batch_writer, read_merged

CITY_TOTALS_SCHEMA = "city STRING, high DOUBLE, low DOUBLE, total DOUBLE, n BIGINT, n_valid BIGINT"
CURRENT_PARTIAL_SCHEMA = ("chunk BIGINT, city STRING, high DOUBLE, low DOUBLE, avg DOUBLE, "
                          "n BIGINT, n_valid BIGINT, computed_at TIMESTAMP_NTZ")
# date_trunc would return a time with zone, shifted by the session's zone.
HOUR_OF_ARRIVAL = ("file_time - make_dt_interval(0, 0, extract(MINUTE FROM file_time), "
                   "extract(SECOND FROM file_time))")
HOURLY_SCHEMA = "window_start TIMESTAMP_NTZ, file_name STRING, valid BIGINT, malformed BIGINT"


def _start(frame: DataFrame, checkpoint_dir: str, output_dir: str, merge: Merge, schema: str, mode: str,
           available_now: bool, name: str | None) -> StreamingQuery:
    writer = (frame.writeStream.outputMode(mode)
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(batch_writer(output_dir, merge, schema)))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def line_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Chunk-file lines arriving as Parquet files, oldest files first."""
    return (spark.readStream.schema(SCHEMAS["measurement_lines"])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _merge_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("city").agg(
        F.max("high").alias("high"), F.min("low").alias("low"), F.sum("total").alias("total"),
        F.sum("n").alias("n"), F.sum("n_valid").alias("n_valid"))


def start_lines_city_summary(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                             output_dir: str, available_now: bool = True,
                             name: str | None = None, files_per_batch: int = 1) -> StreamingQuery:
    """Maintain the per-city summary of arriving lines; redelivered lines count once."""
    lines = L.parsed_lines(line_stream(spark, source_dir, files_per_batch)).where(F.col("status") == L.VALID)
    temp = F.col("temp")
    readings = drop_seen_lines(lines.select("file_name", "line_no", "city", "temp")).select(
        "city", temp.alias("high"), temp.alias("low"), temp.alias("total"), F.lit(1).alias("n"),
        temp.isNotNull().cast("int").alias("n_valid"))
    return _start(readings, checkpoint_dir, output_dir, _merge_totals, CITY_TOTALS_SCHEMA, "append", available_now, name)


def read_lines_city_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current per-city summary written by :func:`start_lines_city_summary`."""
    return read_merged(spark, output_dir, _merge_totals, CITY_TOTALS_SCHEMA).select(
        "city", "high", "low", F.try_divide("total", "n_valid").alias("avg"), "n", "n_valid")


def _merge_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "file_name").agg(
        F.sum("valid").alias("valid"), F.sum("malformed").alias("malformed"))


def start_hourly_reading_counts(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                                output_dir: str, available_now: bool = True,
                                name: str | None = None, files_per_batch: int = 1) -> StreamingQuery:
    """Count valid and malformed lines per file and arrival hour as files stream in.

    Late files are not dropped: the counts of every hour stay open, and the
    final result covers every line.
    """
    lines = L.parsed_lines(line_stream(spark, source_dir, files_per_batch)).select(
        "file_name", "line_no", F.expr(HOUR_OF_ARRIVAL).alias("window_start"),
        (F.col("status") == L.VALID).cast("int").alias("valid"),
        (F.col("status") == L.MALFORMED).cast("int").alias("malformed"))
    return _start(drop_seen_lines(lines).drop("line_no"), checkpoint_dir, output_dir, _merge_counts, HOURLY_SCHEMA,
                  "append", available_now, name)


def read_hourly_reading_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per arrival hour: distinct files, valid and malformed lines."""
    per_file = read_merged(spark, output_dir, _merge_counts, HOURLY_SCHEMA)
    return per_file.groupBy("window_start").agg(
        F.count_distinct("file_name").alias("files"),
        F.sum("valid").alias("valid"), F.sum("malformed").alias("malformed"))


def _latest_partials(rows: DataFrame) -> DataFrame:
    """The partial with the latest ``computed_at`` for each chunk and city."""
    values = ["high", "low", "avg", "n", "n_valid", "computed_at"]
    return (rows.groupBy("chunk", "city").agg(F.max_by(F.struct(*values), "computed_at").alias("_v"))
            .select("chunk", "city", *[F.col(f"_v.{c}").alias(c) for c in values]))


def start_merge_partials(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                         output_dir: str, available_now: bool = True,
                         name: str | None = None, files_per_batch: int = 1) -> StreamingQuery:
    """Keep the current partial per (chunk, city) as partials arrive in any order.

    The state holds, per key, the partial with the latest ``computed_at``
    (``max_by``), so an older partial arriving late never replaces a newer
    one and an identical repeat changes nothing.
    """
    partials = (spark.readStream.schema(SCHEMAS["partial_summaries"])
                .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    return _start(_latest_partials(partials), checkpoint_dir, output_dir, _latest_partials, CURRENT_PARTIAL_SCHEMA,
                  "update", available_now, name)


def read_merged_partials(spark: SparkSession, output_dir: str) -> DataFrame:
    """The per-city merge of the current partials kept by :func:`start_merge_partials`."""
    return merge_partials(read_merged(spark, output_dir, _latest_partials, CURRENT_PARTIAL_SCHEMA))
