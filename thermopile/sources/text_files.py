"""Delimited text: headed CSV for station tables, ``city;temp`` chunk files for readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopile.functions.text import chunk_label
from thermopile.sources.lines import line_fields, VALID
from thermopile.functions.values import strip_spaces

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "multiLine": "true",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 CSV files with a header; quotes are doubled inside values."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headed CSV with declared types, trimming whitespace around values.

    Whitespace inside quotes is kept by the CSV parser, so text columns are
    trimmed again after reading.
    """
    df = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: strip_spaces(F.col(c)) for c in text})


def temp_text(temp: Column) -> Column:
    """A temperature as plain decimal text (no exponent); 'NA' when null, NaN or infinite."""
    plain = F.abs(temp)
    simple = (plain == 0) | ((plain >= 1e-3) & (plain < 1e7))
    # 340 places show the smallest double; digits beyond the value's own are zeros.
    fixed = F.regexp_replace(F.format_string("%.340f", temp), r"0+$", "")
    as_text = F.when(simple, temp.cast("string")).otherwise(F.regexp_replace(fixed, r"\.$", ""))
    return F.when(temp.isNull() | F.isnan(temp) | (plain == float("inf")), F.lit("NA")).otherwise(as_text)


def writable_readings(readings: DataFrame, key: str = "city") -> DataFrame:
    """Readings that can be written as a line: a non-blank city without ';', '"' or line feed inside."""
    city = strip_spaces(F.col(key))
    return readings.where(city.isNotNull() & (city != "") & ~city.contains("\n")
                          & ~city.contains(";") & ~city.contains('"'))


def write_chunk_files(readings: DataFrame, path: str, chunk_size: int,
                      key: str = "city", value: str = "temp") -> None:
    """Write headerless UTF-8 ``city;temp`` lines, at most ``chunk_size`` lines per file."""
    lines = writable_readings(readings, key).select(
        F.concat(strip_spaces(F.col(key)), F.lit(";"), temp_text(F.col(value))).alias("value"))
    lines.write.mode("overwrite").option("maxRecordsPerFile", chunk_size).text(path)


def read_chunk_files(spark: SparkSession, path: str) -> DataFrame:
    """Read chunk files back by the line rules; one row per valid line (city, temp)."""
    raw = spark.read.text(path, lineSep="\n")
    fields = line_fields(F.col("value"))
    return (raw.select(fields["status"].alias("_s"), fields["city"].alias("city"),
                       fields["temp"].alias("temp"))
            .where(F.col("_s") == VALID).drop("_s"))


def read_delimited_inferred(spark: SparkSession, path: str, names: tuple[str, ...] = ("city", "temp"),
                            sep: str = ";") -> DataFrame:
    """Read headerless delimited files with given column names and inferred types.

    Type inference costs one extra pass over the files before the read
    itself; when the types are known, :func:`read_chunk_files` (declared
    parsing rules) avoids it. ``NA`` and empty fields read as null.
    """
    df = (spark.read.option("sep", sep).option("header", "false").option("inferSchema", "true")
          .option("nullValue", "NA").option("ignoreLeadingWhiteSpace", "true")
          .option("ignoreTrailingWhiteSpace", "true").option("encoding", "UTF-8").csv(path))
    return df.toDF(*names)


def write_numbered_chunks(readings: DataFrame, path: str) -> None:
    """Write the readings of each ``chunk`` as ``city;temp`` lines to a folder of its own.

    Folders are named ``chunk_file=chunk_0001`` and so on.
    """
    lines = writable_readings(readings).select(
        F.concat(strip_spaces(F.col("city")), F.lit(";"), temp_text(F.col("temp"))).alias("value"),
        chunk_label(F.col("chunk")).alias("chunk_file"))
    lines.write.partitionBy("chunk_file").text(path)


def read_numbered_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_numbered_chunks`` back: ``chunk_file``, ``city`` and ``temp`` of valid lines."""
    fields = line_fields(F.col("value"))
    return (spark.read.text(path, lineSep="\n").where(fields["status"] == VALID)
            .select("chunk_file", fields["city"].alias("city"), fields["temp"].alias("temp")))
