"""Jobs over the raw chunk-file lines table ``measurement_lines``.

Lines are parsed by the rules in :mod:`thermopile.sources.lines`; a line
redelivered under the same (file_name, line_no) counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopile.operators import summary
from thermopile.operators.positions import first_positions, leading_files
from thermopile.operators.repeated_files import most_similar_files
from thermopile.session import new_work_path
from thermopile.sources import lines as L
from thermopile.sources.tables import read_table

DEFAULT_PREFIX_SIZES = (1000, 10000, 100000, 1000000)

# Reference SQL (DuckDB). The common part classifies each distinct line.
CLASSIFIED_LINES_SQL = r"""
WITH per_line AS (
  SELECT file_name, line_no, any_value(line) AS line, any_value(file_time) AS file_time,
         count(*) AS copies
  FROM measurement_lines GROUP BY file_name, line_no),
fields AS (
  SELECT *, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS stripped,
         strlen(line) - strlen(replace(line, ';', '')) AS seps,
         regexp_replace(split_part(line, ';', 1), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS city_text,
         regexp_replace(split_part(line, ';', 2), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS temp_text
  FROM per_line),
classified AS (
  SELECT *, CASE
      WHEN stripped = '' THEN NULL
      WHEN seps <> 1 THEN 'field_count'
      WHEN city_text = '' OR contains(city_text, '"') THEN 'bad_city'
      WHEN temp_text NOT IN ('', 'NA')
           AND NOT regexp_full_match(temp_text, '[+\-−]?[0-9]+(\.[0-9]+)?') THEN 'bad_temp'
    END AS reason
  FROM fields),
lines AS (
  SELECT file_name, line_no, line, file_time, copies, reason,
         CASE WHEN stripped = '' THEN 'empty' WHEN reason IS NOT NULL THEN 'malformed'
              ELSE 'valid' END AS status,
         CASE WHEN stripped <> '' AND reason IS NULL THEN city_text END AS city,
         CASE WHEN stripped <> '' AND reason IS NULL AND temp_text NOT IN ('', 'NA')
              THEN CAST(replace(replace(temp_text, '−', '-'), '+', '') AS DOUBLE) END AS temp
  FROM classified)
"""

INGEST_MEASUREMENT_LINES_SQL = CLASSIFIED_LINES_SQL + """
SELECT file_name, line_no, city, temp FROM lines WHERE status = 'valid'
"""

QUARANTINE_MALFORMED_LINES_SQL = CLASSIFIED_LINES_SQL + """
SELECT file_name, line_no, line, reason FROM lines WHERE status = 'malformed'
"""

CHUNK_FILE_QUALITY_REPORT_SQL = CLASSIFIED_LINES_SQL + """
SELECT file_name, max(file_time) AS file_time, CAST(sum(copies) AS BIGINT) AS rows,
       count(*) AS lines, CAST(sum(copies) - count(*) AS BIGINT) AS duplicates,
       count(*) FILTER (WHERE status = 'empty') AS empty,
       count(*) FILTER (WHERE status = 'valid') AS valid,
       count(*) FILTER (WHERE status = 'valid' AND temp IS NULL) AS null_temp,
       count(*) FILTER (WHERE status = 'malformed') AS malformed
FROM lines GROUP BY file_name
"""

LINES_CITY_SUMMARY_SQL = CLASSIFIED_LINES_SQL + """
SELECT city, max(temp) AS high, min(temp) AS low, avg(temp) AS avg,
       count(*) AS n, count(temp) AS n_valid
FROM lines WHERE status = 'valid' GROUP BY city
"""

FIRST_N_READINGS_SQL = CLASSIFIED_LINES_SQL + """
SELECT row_number() OVER (ORDER BY encode(file_name), line_no) AS pos,
       file_name, line_no, city, temp
FROM lines WHERE status = 'valid'
QUALIFY pos <= 1000
"""

PREFIX_SIZE_SUMMARIES_SQL = CLASSIFIED_LINES_SQL + """
, ordered AS (
  SELECT row_number() OVER (ORDER BY encode(file_name), line_no) AS pos, city, temp
  FROM lines WHERE status = 'valid'),
sizes AS (SELECT unnest([1000, 10000, 100000, 1000000]) AS limit_rows)
SELECT CAST(limit_rows AS BIGINT) AS limit_rows, city, max(temp) AS high, min(temp) AS low,
       avg(temp) AS avg, count(*) AS n
FROM ordered JOIN sizes ON pos <= limit_rows
GROUP BY limit_rows, city
"""


INFERRED_CHUNK_FILE_TYPES_SQL = r"""
WITH filled AS (
  SELECT file_name, string_split(any_value(line), ';') AS parts FROM measurement_lines
  GROUP BY file_name, line_no HAVING trim(any_value(line), e' \t\r') <> ''),
fields AS (SELECT file_name, unnest(range(1, len(parts) + 1)) AS field_no, parts FROM filled),
texts AS (SELECT file_name, field_no, trim(parts[field_no], e' \t\r') AS t FROM fields),
kinds AS (
  SELECT file_name, field_no, t IN ('', 'NA') AS gone, regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?') AS number,
         NOT contains(t, '.') AND TRY_CAST(t AS BIGINT) IS NOT NULL AS whole FROM texts),
counts AS (
  SELECT file_name, field_no, count(*) FILTER (WHERE NOT gone) AS present,
         count(*) FILTER (WHERE NOT gone AND NOT number) AS text_values,
         count(*) FILTER (WHERE NOT gone AND number AND NOT whole) AS fractions
  FROM kinds GROUP BY file_name, field_no)
SELECT file_name, CAST(field_no AS INTEGER) AS field_no,
       CASE WHEN text_values > 0 OR present = 0 THEN 'string' WHEN fractions > 0 THEN 'double' ELSE 'bigint' END
         AS inferred_type,
       present, (SELECT count(*) FROM filled f WHERE f.file_name = counts.file_name) - present AS missing, text_values
FROM counts
"""

REPEATED_CHUNK_FILES_SQL = """
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM measurement_lines),
sizes AS (SELECT file_name, count(*) AS lines FROM l GROUP BY file_name),
pairs AS (SELECT a.file_name, b.file_name AS other_file, count(*) AS shared
          FROM l a JOIN l b ON a.line_no = b.line_no AND a.line = b.line AND a.file_name <> b.file_name
          GROUP BY a.file_name, b.file_name),
best AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY shared DESC, encode(other_file)) AS place
         FROM pairs)
SELECT s.file_name, lines, other_file, coalesce(shared, 0) AS shared, coalesce(shared, 0) / lines AS share
FROM sizes s LEFT JOIN best b ON s.file_name = b.file_name AND place = 1
"""


def measurement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurement_lines")


def ingest_lines(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Parse, deduplicate and store ``lines`` at ``path``; return the typed readings.

    Typed readings and quarantined lines are written in one pass, apart, under
    ``path`` (see :func:`thermopile.sources.lines.store_classified`).
    """
    L.store_classified(lines, path)
    return L.read_stored_readings(spark, path)


def ingest_measurement_lines(spark: SparkSession, data_dir: str,
                             output_path: str | None = None) -> DataFrame:
    """Parse raw lines into typed readings, quarantining malformed lines, and store both."""
    path = output_path or new_work_path(spark, "ingest_measurement_lines")
    return ingest_lines(spark, measurement_lines(spark, data_dir), path)


def quarantine_malformed_lines(spark: SparkSession, data_dir: str,
                               output_path: str | None = None) -> DataFrame:
    """Every malformed line with the reason it was rejected, stored apart from the readings."""
    path = output_path or new_work_path(spark, "quarantine_malformed_lines")
    L.store_classified(measurement_lines(spark, data_dir), path)
    return L.read_stored_quarantine(spark, path)


def chunk_file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chunk file: delivered, duplicate, empty, valid, missing-value and malformed lines.

    Copies are counted per (file, line) first, so the second aggregation per
    file sees one small row per line and a huge file does not overload a task.
    """
    status = F.col("status")
    return (L.line_statuses(measurement_lines(spark, data_dir)).groupBy("file_name").agg(
        F.max("file_time").alias("file_time"),
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(status == L.EMPTY, 1)).alias("empty"),
        F.count(F.when(status == L.VALID, 1)).alias("valid"),
        F.count(F.when(F.col("missing"), 1)).alias("null_temp"),
        F.count(F.when(status == L.MALFORMED, 1)).alias("malformed"))
        .select("file_name", "file_time", "rows", "lines",
                (F.col("rows") - F.col("lines")).alias("duplicates"),
                "empty", "valid", "null_temp", "malformed"))


def lines_city_summary(spark: SparkSession, data_dir: str,
                       output_path: str | None = None) -> DataFrame:
    """From raw lines to the per-city maximum, minimum, mean and counts.

    The lines are parsed once and stored (typed readings and quarantined
    malformed lines apart); the summary reads the stored typed readings.
    """
    path = output_path or new_work_path(spark, "lines_city_summary")
    readings = ingest_lines(spark, measurement_lines(spark, data_dir), path)
    return summary.city_summary(readings, with_counts=True)


def _leading_readings(lines: DataFrame, n: int) -> DataFrame:
    """The first ``n`` valid readings with their ``pos``; files that lie behind them are not parsed."""
    return first_positions(L.valid_readings(leading_files(lines, L.valid_readings, n)), n)


def first_n_readings(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` valid readings in (file_name, line_no) order, with 1-based ``pos``."""
    return _leading_readings(measurement_lines(spark, data_dir), n).select("pos", "file_name", "line_no", "city", "temp")


def prefix_size_summaries(spark: SparkSession, data_dir: str,
                          sizes: Sequence[int] = DEFAULT_PREFIX_SIZES) -> DataFrame:
    """Per-city summary of the first ``s`` readings, for every ``s`` in ``sizes``, in one job.

    Each reading within the largest prefix is given the smallest size that
    contains it (its band); readings are summarized per (band, city), and each
    size merges the bands up to it. The readings are scanned once and every
    reading is aggregated once, whatever the number of sizes.
    """
    sizes = sorted(set(int(s) for s in sizes))
    placed = _leading_readings(measurement_lines(spark, data_dir), sizes[-1])
    band = F.lit(sizes[-1])
    for s in reversed(sizes[:-1]):
        band = F.when(F.col("pos") <= s, F.lit(s)).otherwise(band)
    banded = (placed.withColumn("band", band.cast("bigint"))
              .groupBy("band", "city")
              .agg(F.max("temp").alias("high"), F.min("temp").alias("low"),
                   F.sum("temp").alias("total"), F.count("temp").alias("n_valid"),
                   F.count(F.lit(1)).alias("n")))
    size_list = F.array(*[F.lit(s).cast("bigint") for s in sizes])
    spread = banded.withColumn(
        "limit_rows", F.explode(F.filter(size_list, lambda s: s >= F.col("band"))))
    return (spread.groupBy("limit_rows", "city")
            .agg(F.max("high").alias("high"), F.min("low").alias("low"),
                 F.try_divide(F.sum("total"), F.sum("n_valid")).alias("avg"),
                 F.sum("n").alias("n")))


def inferred_chunk_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type that each field of each chunk file could be read as, and what stands in the way."""
    return L.infer_field_types(measurement_lines(spark, data_dir))


def repeated_chunk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each chunk file, the other file most like it, to find files delivered again under another name."""
    return most_similar_files(measurement_lines(spark, data_dir))
