"""Page extraction and cleaning, checked against a plain-Python HTML model."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from tests import page_model as M
from tests.oracle import assert_same_rows
from thermopile.plans import pages as P
from thermopile.sources import pages as PG
from thermopile.operators import station_pages as SP
from thermopile.sources.tables import read_table


def _model(data_dir):
    path = os.path.join(data_dir, "station_pages.parquet")
    pages = duckdb.connect().execute(
        f"SELECT page_id, fetched_at, html FROM read_parquet('{path}')").fetchall()
    rows, counts = [], {}
    for page_id, _, html_text in pages:
        r, n = M.page_rows(page_id, html_text)
        rows += r
        counts[page_id] = n
    return pages, rows, counts


def test_extract_page_tables(spark, data_dir):
    _, rows, _ = _model(data_dir)
    expected = []
    for page_id, t_no, r_no, header, cells in rows:
        expected.append((page_id, t_no, r_no,
                         {h: (cells[i] if i < len(cells) else None) for i, h in enumerate(header)}))
    got = [tuple(r) for r in P.extract_page_tables(spark, data_dir).collect()]
    assert_same_rows(got, expected)


def test_clean_station_pages(spark, data_dir):
    _, rows, _ = _model(data_dir)
    got = [tuple(r) for r in P.clean_station_pages(spark, data_dir).collect()]
    assert_same_rows(got, M.clean_rows(rows))


def test_page_cell_parse_failures(spark, data_dir):
    _, rows, _ = _model(data_dir)
    expected = [(p, t, r, c, raw[c]) for p, t, r, raw in M.climate(rows)
                for c in M.NUMERIC if M.number(raw[c]) is None]
    got = [tuple(r) for r in P.page_cell_parse_failures(spark, data_dir).collect()]
    assert_same_rows(got, expected)


def test_page_table_inventory(spark, data_dir):
    pages, rows, counts = _model(data_dir)
    clean = M.clean_rows(rows)
    expected = []
    for page_id, _, html_text in pages:
        parser = M._Tables()
        parser.feed(html_text)
        climate_tables = sum(
            1 for t in parser.tables
            if {"Country", "City", "Year"} <= set(next(
                ([c for _, c in r] for r in t if r and all(x == "th" for x, _ in r)), [])))
        data_rows = sum(1 for p, *_ in M.climate(rows) if p == page_id)
        expected.append((page_id, counts[page_id], climate_tables, data_rows,
                         sum(1 for c in clean if c[0] == page_id)))
    got = [tuple(r) for r in P.page_table_inventory(spark, data_dir).collect()]
    assert_same_rows(got, expected)


def test_latest_station_values(spark, data_dir):
    pages, rows, _ = _model(data_dir)
    fetched = {p: f for p, f, _ in pages}
    best = {}
    for row in M.clean_rows(rows):
        page_id, t_no, r_no, country, city = row[:5]
        rank = (fetched[page_id], page_id, -t_no, -r_no)
        if (country, city) not in best or rank > best[(country, city)][0]:
            best[(country, city)] = (rank, row)
    expected = [(r[3], r[4], *r[5:], r[0]) for _, r in best.values()]
    got = [tuple(r) for r in P.latest_station_values(spark, data_dir).collect()]
    assert_same_rows(got, expected)


def test_load_or_build_reuses_stored_table(spark, data_dir, scratch_dir):
    path = os.path.join(scratch_dir, "stations-" + os.path.basename(data_dir))
    first = [tuple(r) for r in P.load_or_build_station_table(spark, data_dir, path).collect()]
    second = [tuple(r) for r in P.load_or_build_station_table(spark, data_dir, path).collect()]
    assert_same_rows(first, second)
    _, rows, _ = _model(data_dir)
    assert_same_rows(first, [r[3:] for r in M.clean_rows(rows)])


def test_partly_written_table_is_rebuilt(spark, data_dir, scratch_dir):
    path = os.path.join(scratch_dir, "partial-" + os.path.basename(data_dir))
    spark.createDataFrame([("X", "Y")], "Country STRING, City STRING").write.parquet(path)
    got = P.load_or_build_station_table(spark, data_dir, path).collect()
    _, rows, _ = _model(data_dir)
    assert len(got) == len(M.clean_rows(rows))


def test_fixture_page(spark):
    page = (
        "<table>\n<tr><th>Country</th><th>City</th><th>Year</th><th>Ref.</th></tr>\n"
        '<tr><td>A</td><td><a href="/x">Alpha</a> (North)</td><td>18.2<br>(64.8)</td><td>[1]</td></tr>\n'
        "<tr><td>B</td><td>Beta &amp; Co</td><td>−3.5<br>(25.7)</td><td>[2]</td></tr>\n"
        "</table>\n<table>\n<tr><th>City</th><th>Country</th><th>Year</th></tr>\n"
        "<tr><td>Gamma</td><td>C</td><td>n/a</td></tr>\n<tr><td>Delta</td><td>D</td><td>7</td></tr>\n"
        "<tr><td>Eps</td></tr>\n</table>")
    pages = spark.createDataFrame([(1, page)], "page_id BIGINT, html STRING")
    rows = SP.climate_rows(pages)
    got = [(r.Country, r.City, r.Year) for r in rows.select(
        "page_id", "table_no", "row_no", "Country", "City", "Year").collect()]
    assert ("B", "Beta & Co", "−3.5\n(25.7)") in got
    assert ("D", "Delta", "7") in got
    assert ("Eps", None, None) not in got
    assert (None, "Eps", None) in got
    header = [r.header for r in PG.page_tables(pages).collect()]
    assert header[0] == ["Country", "City", "Year", "Ref."]


def test_nested_tables_and_missing_end_tags(spark):
    page = ("<TABLE><tr><th>City<th>&nbsp;Year&nbsp;<th>City<tbody>"
            "<tr><td title='a > b'>Oslo<td>5<!-- <table><tr><td>no</table> --><td>x"
            "<tr><td>Rome <table><tr><td>in<br>side</table> end<td>16</table><table></table>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, "no table")], "page_id BIGINT, html STRING")
    rows = [(r.table_no, r.parent_table_no, r.parent_row_no, r.row_no, r.col_no, r.header, r.text)
            for r in PG.table_cells(pages).collect()]
    assert sorted(rows, key=lambda r: (r[0], r[3], r[4])) == [
        (1, None, None, 1, 1, "City", "Oslo"), (1, None, None, 1, 2, "Year", "5"), (1, None, None, 1, 3, "City", "x"),
        (1, None, None, 2, 1, "City", "Rome  end"), (1, None, None, 2, 2, "Year", "16"), (1, None, None, 2, 3, "City", None),
        (2, 1, 2, 1, 1, None, "in\nside")]
    maps = [r.cells for r in PG.rows_as_maps(PG.table_rows(pages)).where("table_no = 1").collect()]
    assert {"City": "Oslo", "Year": "5"} in maps
    assert [r.n for r in pages.select(F.size(PG.read_tables("html")).alias("n")).collect()] == [3, 0, 0]


def test_refreshing_again_changes_nothing(spark, data_dir, tmp_path):
    first = P.refresh_station_table(spark, data_dir, output_path=str(tmp_path / "first"))
    again = P.refresh_station_table(spark, data_dir, str(tmp_path / "first"), str(tmp_path / "again"))
    assert {r.status for r in again.select("status").distinct().collect()} <= {"same", "kept"}
    assert_same_rows([tuple(r) for r in again.drop("status").collect()],
                     [tuple(r) for r in first.drop("status").collect()])


def test_refresh_says_what_changed(spark):
    columns = ["Country", "City", *M.NUMERIC]
    rows = lambda *places: spark.createDataFrame(
        [(country, city, *[value] * 13) for country, city, value in places],
        ", ".join(["Country string", "City string", *(f"{c} double" for c in M.NUMERIC)])).select(*columns)
    stored = rows(("A", "x ", 1.0), ("A", "y", 1.0), ("A", "y", None), ("A", "Z", 1.0), (None, "x", 1.0))
    latest = rows(("A", "x", 1.0), ("A", "y", 2.0), ("A", "z", 3.0))
    got = SP.refresh_stations(stored, latest).select("Country", "City", "Jan", "status").collect()
    assert_same_rows([tuple(r) for r in got], [
        ("A", "x ", 1.0, "same"), ("A", "y", 2.0, "updated"), ("A", "y", 2.0, "updated"), ("A", "Z", 1.0, "kept"),
        (None, "x", 1.0, "kept"), ("A", "z", 3.0, "new")])


def test_catalog_holds_every_row_of_every_source(spark, data_dir):
    got = {r["source"]: r["count"] for r in P.station_source_catalog(spark, data_dir).groupBy("source").count().collect()}
    expected = {"table": read_table(spark, data_dir, "station_climate").count(),
                "page": P.latest_station_values(spark, data_dir).count(),
                "readings": read_table(spark, data_dir, "observations").select("city").distinct().count()}
    assert got == {name: n for name, n in expected.items() if n}
