"""Cleaning climate tables of stored pages into station rows.

A climate table has Country, City and Year among its header texts. In each
cell, on every line, the span from the first '(' to the last ')' after it is
removed (Fahrenheit values and notes), and the text is trimmed. Months and
Year are numbers: U+2212 becomes '-', then a plain decimal with an optional
'-' is read; anything else is missing. Rows with any missing or empty value
among the fifteen station columns are dropped; text is not case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermopile.functions.values import UNICODE_MINUS
from thermopile.sources.pages import read_tables, table_rows
from thermopile.sources.tables import MONTHS, STATION_COLUMNS

NUMERIC_COLUMNS = [*MONTHS, "Year"]
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def trim_whitespace(c: Column) -> Column:
    """Remove white space of any kind, no-break spaces included, around a text."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def clean_cell(c: Column) -> Column:
    """Remove parenthesized spans line by line, then trim the whole text."""
    without_notes = F.regexp_replace(c, r"\([^\n]*\)", "")
    return trim_whitespace(without_notes)


def cell_number(c: Column) -> Column:
    """The cleaned cell as a number, or null when it is not a plain decimal."""
    text = F.translate(clean_cell(c), UNICODE_MINUS, "-")
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def _cell(name: str) -> Column:
    position = F.array_position(F.col("header"), name)
    return F.when(position > 0, F.try_element_at(F.col("cells"), position.cast("int")))


def _is_climate() -> Column:
    return (F.array_contains("header", "Country") & F.array_contains("header", "City")
            & F.array_contains("header", "Year"))


def climate_rows(pages: DataFrame) -> DataFrame:
    """Data rows of climate tables, one raw text column per station column."""
    return table_rows(pages).where(_is_climate()).select(
        "page_id", "table_no", "row_no", *[_cell(c).alias(c) for c in STATION_COLUMNS])


def _numbers() -> Column:
    """All numeric cells of a row as one array, so that the cleaning code exists once and not per column."""
    return F.transform(F.array(*NUMERIC_COLUMNS), cell_number)


def _is_complete(country: Column, city: Column, numbers: Column) -> Column:
    return (country != "") & (city != "") & F.forall(numbers, lambda n: n.isNotNull())


def clean_station_rows(climate: DataFrame) -> DataFrame:
    """Typed station rows; rows with any missing or empty value are dropped."""
    place = ["page_id", "table_no", "row_no"]
    typed = climate.select(*place, clean_cell(F.col("Country")).alias("Country"), clean_cell(F.col("City")).alias("City"),
                           _numbers().alias("_numbers"))
    complete = typed.where(_is_complete(F.col("Country"), F.col("City"), F.col("_numbers")))
    return complete.select(*place, "Country", "City", *[F.get("_numbers", F.lit(k)).alias(c) for k, c in enumerate(NUMERIC_COLUMNS)])


def inventory(pages: DataFrame) -> DataFrame:
    """Per page: tables, climate tables, their data rows and rows that survive cleaning; pages are parsed once."""
    tables = pages.select("page_id", F.inline_outer(read_tables("html")))
    rows = tables.select("page_id", "table_no", _is_climate().alias("climate"), "header",
                         F.posexplode_outer("data_rows").alias("_at", "cells"))
    texts = rows.select("page_id", "table_no", "climate", "_at", *[_cell(c).alias(c) for c in STATION_COLUMNS])
    clean = _is_complete(clean_cell(F.col("Country")), clean_cell(F.col("City")), _numbers())
    first = F.col("table_no").isNotNull() & (F.coalesce("_at", F.lit(0)) == 0)
    data_row = F.col("climate") & F.col("_at").isNotNull()
    return texts.groupBy("page_id").agg(
        F.count_if(first).cast("int").alias("tables"), F.count_if(first & F.col("climate")).cast("int").alias("climate_tables"),
        F.count_if(data_row).alias("data_rows"), F.count_if(data_row & clean).alias("clean_rows"))


def cell_parse_failures(climate: DataFrame) -> DataFrame:
    """(page_id, table_no, row_no, column_name, raw) for numeric cells that do not parse."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw"))
                      for c in NUMERIC_COLUMNS])
    exploded = climate.select("page_id", "table_no", "row_no", F.inline(cells))
    return exploded.where(cell_number(F.col("raw")).isNull())


def value_history(rows: DataFrame) -> DataFrame:
    """Versions of the values of each (Country, City) with the period in which each was current.

    Of the rows fetched at one time, the one with the largest page_id counts,
    then the smallest table_no and row_no. Fetches that follow each other with
    equal values form one version; values that return later form a new one.
    """
    station = ["Country", "City"]
    rank = F.struct(F.col("page_id"), -F.col("table_no"), -F.col("row_no"))
    fetches = rows.groupBy(*station, "fetched_at").agg(F.max_by(F.struct(*NUMERIC_COLUMNS), rank).alias("shown"))
    in_time = Window.partitionBy(*station).orderBy("fetched_at")
    changed = ~F.col("shown").eqNullSafe(F.lag("shown").over(in_time))
    versions = (fetches.withColumn("changed", changed.cast("int"))
                .withColumn("version", F.sum("changed").over(in_time).cast("int"))
                .groupBy(*station, "version")
                .agg(F.first("shown").alias("shown"), F.min("fetched_at").alias("valid_from"), F.count("*").alias("fetches")))
    valid_to = F.lead("valid_from").over(Window.partitionBy(*station).orderBy("version"))
    return versions.select(*station, "version", "shown.*", "valid_from", valid_to.alias("valid_to"), "fetches")


def refresh_stations(stations: DataFrame, latest: DataFrame) -> DataFrame:
    """Stations with the newest published values and a ``status`` that says what changed.

    ``latest`` has one row per trimmed Country and City. A station it does not
    list is ``kept``; one that only it lists is ``new``; others are ``updated``
    or ``same``.
    """
    page = latest.select(F.struct(*STATION_COLUMNS).alias("page"))
    stored = stations.select(F.struct(*STATION_COLUMNS).alias("stored"))
    same_place = (trim_whitespace(F.col("stored.Country")) == F.col("page.Country")) & (
        trim_whitespace(F.col("stored.City")) == F.col("page.City"))
    listed, known = F.col("page").isNotNull(), F.col("stored").isNotNull()
    unchanged = F.lit(True)
    for name in NUMERIC_COLUMNS:
        unchanged = unchanged & F.col(f"stored.{name}").eqNullSafe(F.col(f"page.{name}"))
    status = F.when(~known, "new").when(~listed, "kept").when(unchanged, "same").otherwise("updated")
    place = [F.when(known, F.col(f"stored.{c}")).otherwise(F.col(f"page.{c}")).alias(c) for c in ("Country", "City")]
    values = [F.when(listed, F.col(f"page.{c}")).otherwise(F.col(f"stored.{c}")).alias(c) for c in NUMERIC_COLUMNS]
    return stored.join(page, same_place, "full").select(*place, *values, status.alias("status"))
