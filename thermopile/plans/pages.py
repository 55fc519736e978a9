"""Jobs over stored web pages (``station_pages``) that carry station tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopile.operators import station_pages as SP
from thermopile.operators.summary import city_summary
from thermopile.session import new_work_path, path_exists, write_marker
from thermopile.sources import pages as PG
from thermopile.sources.tables import SCHEMAS, STATION_COLUMNS, read_table

COMPLETE_MARKER = "_COMPLETE"


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_pages")


def extract_page_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data row of every HTML table as a map from header text to cell text."""
    return PG.rows_as_maps(PG.table_rows(_pages(spark, data_dir)))


def station_pages_nested_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of every table, with the place of tables that lie in a cell."""
    return PG.table_cells(read_table(spark, data_dir, "nested_pages"))


def clean_station_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate tables of the pages as clean station rows with numeric months and Year."""
    return SP.clean_station_rows(SP.climate_rows(_pages(spark, data_dir)))


def page_cell_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate-table month and Year cells whose cleaned text is not a number."""
    return SP.cell_parse_failures(SP.climate_rows(_pages(spark, data_dir)))


def page_table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: tables, climate tables, their data rows and rows that survive cleaning."""
    return SP.inventory(_pages(spark, data_dir))


def _fetched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean station rows with the time at which their page was fetched."""
    pages = _pages(spark, data_dir)
    return SP.clean_station_rows(SP.climate_rows(pages)).join(pages.select("page_id", "fetched_at"), "page_id")


def latest_station_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One station row per exact (Country, City), taken from the most recently fetched page.

    Ties go to the larger page_id, then the smaller table_no and row_no. The
    choice is one ``max_by`` aggregate, so it is reduced inside each task
    before the shuffle.
    """
    rank = F.struct(F.col("fetched_at"), F.col("page_id"), -F.col("table_no"), -F.col("row_no"))
    values = [c for c in STATION_COLUMNS if c not in ("Country", "City")]
    chosen = (_fetched_rows(spark, data_dir).groupBy("Country", "City")
              .agg(F.max_by(F.struct(*values, "page_id"), rank).alias("_v")))
    return chosen.select("Country", "City", *[F.col(f"_v.{c}").alias(c) for c in values],
                         F.col("_v.page_id").alias("page_id"))


def station_value_history(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Every version of each station's published values and the period in which it was current.

    The history is stored as a table at ``output_path``.
    """
    history = SP.value_history(_fetched_rows(spark, data_dir))
    path = output_path or new_work_path(spark, "station_value_history")
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def load_or_build_station_table(spark: SparkSession, data_dir: str,
                                path: str | None = None) -> DataFrame:
    """The stored station table at ``path``, or build it from the pages and store it.

    A table counts as stored only when its completion marker exists; the
    marker is written after the Parquet write has committed, so a partly
    written table is rebuilt rather than read.
    """
    target = path or new_work_path(spark, "station_table")
    schema = ", ".join(["Country STRING", "City STRING"]
                       + [f"{c} DOUBLE" for c in STATION_COLUMNS[2:]])
    if path_exists(spark, f"{target}/{COMPLETE_MARKER}"):
        return spark.read.schema(schema).parquet(target)
    built = clean_station_pages(spark, data_dir).select(*STATION_COLUMNS)
    built.write.mode("overwrite").parquet(target)
    write_marker(spark, f"{target}/{COMPLETE_MARKER}")
    return spark.read.schema(schema).parquet(target)


def refresh_station_table(spark: SparkSession, data_dir: str, stations_path: str | None = None,
                          output_path: str | None = None) -> DataFrame:
    """Bring the station table up to date with the stored pages, store it and say what changed.

    The table is the one at ``stations_path``, such as the output of an
    earlier run, or else ``station_climate``. The refreshed table goes to
    ``output_path``, which must be another folder.
    """
    stations = (spark.read.schema(SCHEMAS["station_climate"]).parquet(stations_path) if stations_path
                else read_table(spark, data_dir, "station_climate"))
    refreshed = SP.refresh_stations(stations, latest_station_values(spark, data_dir))
    path = output_path or new_work_path(spark, "refresh_station_table")
    refreshed.write.parquet(path)
    return spark.read.schema(refreshed.schema).parquet(path)


def station_source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """All that the station table, the pages and the readings say about stations, in one table."""
    sources = {
        "table": read_table(spark, data_dir, "station_climate"),
        "page": latest_station_values(spark, data_dir),
        "readings": city_summary(read_table(spark, data_dir, "observations"), with_counts=True)
        .withColumnRenamed("city", "City"),
    }
    stacked = [rows.withColumn("source", F.lit(name)) for name, rows in sources.items()]
    union = stacked[0]
    for rows in stacked[1:]:
        union = union.unionByName(rows, allowMissingColumns=True)
    return union.select("source", *STATION_COLUMNS, "page_id", "high", "low", "avg", "n", "n_valid")
