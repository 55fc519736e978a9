"""Extracting HTML tables from stored web pages.

Each page is parsed once, in Arrow batches, by an event-based HTML parser, so
end tags may be missing where HTML allows it, comments and attribute values
may hold anything, and tables inside table cells are tables of their own.
Tables are numbered from 1 in the order of their start tags. A table's header
is its first row of only ``th`` cells; its data rows are the rows with a
``td`` cell, numbered in order.

In a cell, ``<br>`` becomes a newline, other markup vanishes, entities are
decoded, and then white space and no-break spaces around the text are removed.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

TABLE_TYPE = ArrayType(StructType([
    StructField("table_no", IntegerType()), StructField("parent_table_no", IntegerType()),
    StructField("parent_row_no", IntegerType()), StructField("header", ArrayType(StringType())),
    StructField("data_rows", ArrayType(ArrayType(StringType())))]))
ARROW_TYPE = pa.list_(pa.struct([
    ("table_no", pa.int32()), ("parent_table_no", pa.int32()), ("parent_row_no", pa.int32()),
    ("header", pa.list_(pa.string())), ("data_rows", pa.list_(pa.list_(pa.string())))]))


class _Table:
    """A table being read; rows hold (tag, text pieces) cells."""

    def __init__(self, parent: _Table | None):
        self.parent = parent
        self.parent_row = parent.rows[-1] if parent and parent.in_row else None
        self.rows: list[list[tuple[str, list[str]]]] = []
        self.in_row = self.in_cell = False

    def data_rows(self) -> list[list[tuple[str, list[str]]]]:
        return [row for row in self.rows if any(tag == "td" for tag, _ in row)]


class _TableReader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[_Table] = []
        self.inner: _Table | None = None

    def handle_starttag(self, tag, attrs):
        table = self.inner
        if tag == "table":
            self.inner = _Table(table)
            self.tables.append(self.inner)
        elif table and tag == "tr":
            table.rows.append([])
            table.in_row, table.in_cell = True, False
        elif table and tag in ("td", "th"):
            if not table.in_row:
                table.rows.append([])
            table.rows[-1].append((tag, []))
            table.in_row = table.in_cell = True
        elif tag == "br":
            self.handle_data("\n")

    def handle_endtag(self, tag):
        table = self.inner
        if not table:
            return
        if tag == "table":
            self.inner = table.parent
        elif tag in ("tr", "thead", "tbody", "tfoot"):
            table.in_row = table.in_cell = False
        elif tag in ("td", "th"):
            table.in_cell = False

    def handle_data(self, data):
        if self.inner and self.inner.in_cell:
            self.inner.rows[-1][-1][1].append(data)


def _tables(page: str | None) -> list[dict]:
    reader = _TableReader()
    reader.feed(page or "")
    reader.close()
    number = {id(table): k for k, table in enumerate(reader.tables, start=1)}
    row_number = {id(row): k for table in reader.tables for k, row in enumerate(table.data_rows(), start=1)}
    texts = lambda row: ["".join(pieces).strip() for _, pieces in row]
    return [{"table_no": number[id(table)], "parent_table_no": number.get(id(table.parent)),
             "parent_row_no": row_number.get(id(table.parent_row)),
             "header": next((texts(row) for row in table.rows if row and all(tag == "th" for tag, _ in row)), []),
             "data_rows": [texts(row) for row in table.data_rows()]} for table in reader.tables]


@F.arrow_udf(TABLE_TYPE)
def read_tables(html: pa.Array) -> pa.Array:
    """All tables of each page, nested ones included; null has none."""
    return pa.array([_tables(page) for page in html.to_pylist()], ARROW_TYPE)


def page_tables(pages: DataFrame) -> DataFrame:
    """One row per table: its number, its place in another table, header and data rows."""
    return pages.select("page_id", F.inline(read_tables("html")))


def table_rows(pages: DataFrame) -> DataFrame:
    """One row per data row: page_id, table_no, row_no, header and cell texts."""
    return page_tables(pages).select(
        "page_id", "table_no", "parent_table_no", "parent_row_no", "header",
        F.posexplode("data_rows").alias("_at", "cells")).withColumn("row_no", F.col("_at") + 1).drop("_at")


def table_cells(pages: DataFrame) -> DataFrame:
    """One row per data row and header position, or cell where there is no header.

    ``text`` is null where the row is short. Equal or empty header texts stay
    separate, told apart by ``col_no``.
    """
    width = F.when(F.size("header") > 0, F.size("header")).otherwise(F.size("cells"))
    cells = table_rows(pages).withColumn("col_no", F.explode(F.sequence(F.lit(1), width)))
    return cells.select("page_id", "table_no", "parent_table_no", "parent_row_no", "row_no", "col_no",
                        F.try_element_at("header", F.col("col_no")).alias("header"),
                        F.try_element_at("cells", F.col("col_no")).alias("text"))


def rows_as_maps(rows: DataFrame) -> DataFrame:
    """Map each header text to the cell at its position; missing cells map to null.

    Of several columns with the same header text, the first is taken.
    """
    header = F.col("header")
    positions = F.filter(F.sequence(F.lit(1), F.greatest(F.size(header), F.lit(1))),
                         lambda i: F.array_position(header, F.try_element_at(header, i)) == i)
    entries = F.transform(positions, lambda i: F.struct(
        F.try_element_at(header, i), F.try_element_at(F.col("cells"), i)))
    return rows.select("page_id", "table_no", "row_no", F.map_from_entries(entries).alias("cells"))
