"""Typed access to the measurement tables stored as Parquet.

Each table is read with a declared schema so that no job pays for schema
inference and every job sees the same types. Projections and filters applied
later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

STATION_COLUMNS = ["Country", "City", *MONTHS, "Year"]

SCHEMAS = {
    "observations": "chunk BIGINT, city STRING, temp DOUBLE",
    "measurement_lines": "file_name STRING, line_no BIGINT, line STRING, file_time TIMESTAMP_NTZ",
    "partial_summaries": ("chunk BIGINT, city STRING, high DOUBLE, low DOUBLE, avg DOUBLE, "
                          "n BIGINT, n_valid BIGINT, computed_at TIMESTAMP_NTZ"),
    "station_climate": ", ".join(["Country STRING", "City STRING"]
                                 + [f"{m} DOUBLE" for m in MONTHS] + ["Year DOUBLE"]),
    "station_pages": "page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, html STRING",
    "nested_pages": "page_id BIGINT, html STRING",
    "timed_readings": "read_at TIMESTAMP_NTZ, city STRING, temp DOUBLE",
    "timing_log": "run_id BIGINT, expr STRING, rows BIGINT, time BIGINT, recorded_at TIMESTAMP_NTZ",
    "size_labels": "rows BIGINT, data_size STRING",
    "method_groups": "method STRING, family STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
