"""Parsing raw chunk-file lines (``city;temp``) into typed readings.

Rules for one line:

- A line that is empty after trimming spaces, tabs and carriage returns is
  skipped (status ``empty``).
- It must contain exactly one ``;`` (reason ``field_count``).
- The city is the trimmed text before it; it must be non-empty and contain no
  double quote (reason ``bad_city``). Case, inner spaces and Unicode form are
  kept.
- The trimmed temperature is null when empty or ``NA``; otherwise it must be a
  decimal number with an optional ``+``, ``-`` or U+2212 sign (reason
  ``bad_temp``).

Lines that share ``file_name`` and ``line_no`` are redeliveries of one line
and count once. All rules are built-in column expressions, so parsing runs in
generated JVM code inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermopile.functions.values import is_decimal_text, parse_decimal, strip_spaces
from thermopile.session import path_exists

VALID = "valid"
EMPTY = "empty"
MALFORMED = "malformed"


def _separators(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(";"), F.lit("")))


def line_fields(line: str | Column = "line") -> dict[str, Column]:
    """Column expressions describing one raw line: status, reason, city, temp."""
    line = F.col(line) if isinstance(line, str) else line
    stripped = strip_spaces(line)
    city = strip_spaces(F.substring_index(line, ";", 1))
    temp_text = strip_spaces(F.substring_index(line, ";", -1))
    temp_missing = (temp_text == "") | (temp_text == "NA")
    reason = (F.when(stripped == "", F.lit(None))
              .when(_separators(line) != 1, F.lit("field_count"))
              .when((city == "") | city.contains('"'), F.lit("bad_city"))
              .when(~temp_missing & ~is_decimal_text(temp_text), F.lit("bad_temp")))
    status = (F.when(stripped == "", F.lit(EMPTY))
              .when(reason.isNotNull(), F.lit(MALFORMED))
              .otherwise(F.lit(VALID)))
    temp = F.when(temp_missing, F.lit(None).cast("double")).otherwise(parse_decimal(temp_text))
    return {"status": status, "reason": reason, "city": city, "temp": temp}


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every delivered line with its status and typed fields; only malformed ones keep their text.

    The number is read in a step of its own, which Spark then evaluates once
    for all columns that depend on it.
    """
    line = F.col("line")
    texts = lines.select(
        "file_name", "line_no", "file_time", "line", (strip_spaces(line) == "").alias("blank"),
        (_separators(line) != 1).alias("odd"), strip_spaces(F.substring_index(line, ";", 1)).alias("city"),
        strip_spaces(F.substring_index(line, ";", -1)).alias("value"))
    read = texts.withColumn("missing", F.col("value").isin("", "NA")).withColumn("number", parse_decimal("value"))
    reason = (F.when(F.col("odd"), "field_count")
              .when((F.col("city") == "") | F.col("city").contains('"'), "bad_city")
              .when(~F.col("missing") & F.col("number").isNull(), "bad_temp"))
    judged = read.withColumn("reason", F.when(~F.col("blank"), reason))
    malformed = F.col("reason").isNotNull()
    valid = ~F.col("blank") & ~malformed
    return judged.select(
        "file_name", "line_no", "file_time",
        F.when(F.col("blank"), EMPTY).when(malformed, MALFORMED).otherwise(VALID).alias("status"), "reason",
        F.when(valid, F.col("city")).alias("city"), F.when(valid, F.col("number")).alias("temp"),
        F.when(malformed, line).alias("line"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no) with status, reason and, for valid lines, city and temp.

    Redelivered copies are identical rows. So lines are parsed where they are
    read, and only typed values and the text of malformed lines (``line``, else
    null) are shuffled to find the copies.
    """
    return parsed_lines(lines).distinct()


def line_statuses(lines: DataFrame) -> DataFrame:
    """Per (file_name, line_no): status, whether a valid line has no value, and the number of ``copies``."""
    missing = (F.col("status") == VALID) & F.col("temp").isNull()
    return (parsed_lines(lines).withColumn("missing", missing)
            .groupBy("file_name", "line_no", "file_time", "status", "missing").agg(F.count(F.lit(1)).alias("copies")))


def valid_readings(lines: DataFrame) -> DataFrame:
    """Typed readings (file_name, line_no, city, temp) of the valid lines."""
    valid = parsed_lines(lines.withColumn("file_time", F.lit(None))).where(F.col("status") == VALID)
    return valid.select("file_name", "line_no", "city", "temp").distinct()


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Every malformed line, unchanged, with the first rule it breaks."""
    return (classify_lines(lines).where(F.col("status") == MALFORMED)
            .select("file_name", "line_no", "line", "reason"))


def store_classified(lines: DataFrame, path: str) -> None:
    """Write typed readings and quarantined lines in one pass.

    One Parquet dataset partitioned by status: ``status=valid`` holds the
    typed readings, ``status=malformed`` the quarantined lines with their
    reason. Empty lines are not stored. Writing both from one scan avoids
    parsing the input twice.
    """
    classified = classify_lines(lines).where(F.col("status") != EMPTY)
    stored = classified.select(
        "file_name", "line_no", "city", "temp",
        F.when(F.col("status") == MALFORMED, F.col("line")).alias("line"),
        "reason", "status")
    stored.write.mode("overwrite").partitionBy("status").parquet(path)


def _read_partition(spark, path: str, status: str, schema: str) -> DataFrame:
    target = f"{path}/status={status}"
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target)


def read_stored_readings(spark, path: str) -> DataFrame:
    """The typed readings written by :func:`store_classified`."""
    return _read_partition(spark, path, VALID,
                           "file_name STRING, line_no BIGINT, city STRING, temp DOUBLE")


def read_stored_quarantine(spark, path: str) -> DataFrame:
    """The quarantined lines written by :func:`store_classified`."""
    return _read_partition(spark, path, MALFORMED,
                           "file_name STRING, line_no BIGINT, line STRING, reason STRING")


# What a field of a delimited line holds.
MISSING, WHOLE, FRACTION, TEXT = 0, 1, 2, 3


def field_kinds(line: Column, sep: str = ";") -> Column:
    """For each field of a line, whether it is missing, a whole number, another number or text."""
    def kind(field: Column) -> Column:
        text = F.btrim(field, F.lit(" \t\r"))
        return (F.when((text == "") | (text == "NA"), MISSING)
                .when(text.rlike(r"^[+-]?[0-9]+\z") & text.try_cast("bigint").isNotNull(), WHOLE)
                .when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), FRACTION)
                .otherwise(TEXT).cast("tinyint"))
    return F.transform(F.split(line, sep), kind)


def infer_field_types(lines: DataFrame) -> DataFrame:
    """The narrowest type for each field of each file, from all its lines.

    Lines are reduced to the kinds of their fields before copies of a line are
    removed, so no text is shuffled.
    """
    filled = lines.where(F.btrim("line", F.lit(" \t\r")) != "")
    kinds = filled.select("file_name", "line_no", field_kinds(F.col("line")).alias("kinds")).distinct()
    fields = kinds.select("file_name", F.posexplode("kinds").alias("at", "kind"))
    count = lambda *wanted: F.count(F.when(F.col("kind").isin(*wanted), 1))
    counts = fields.groupBy("file_name", "at").agg(
        F.count(F.lit(1)).alias("rows"), count(WHOLE).alias("whole"), count(FRACTION).alias("fraction"),
        count(TEXT).alias("text_values"))
    present = F.col("whole") + F.col("fraction") + F.col("text_values")
    # Every line has a first field, so the largest count is the number of lines.
    lines_in_file = F.max("rows").over(Window.partitionBy("file_name"))
    inferred = (F.when((F.col("text_values") > 0) | (present == 0), "string")
                .when(F.col("fraction") > 0, "double").otherwise("bigint"))
    return counts.select("file_name", (F.col("at") + 1).alias("field_no"), inferred.alias("inferred_type"),
                         present.alias("present"), (lines_in_file - present).alias("missing"), "text_values")
