"""A plain-Python model of the page jobs, used to check the Spark versions.

It walks each page with the standard library's event-based HTML parser,
which shares no code or method with the regex-based Spark extraction.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
NUMERIC = MONTHS + ["Year"]


class _Tables(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables = []          # list of list of rows; row = list of (tag, text)
        self.depth = 0
        self.row = None
        self.cell = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
            self.depth += 1
        elif tag == "tr" and self.depth:
            self.row = []
        elif tag in ("td", "th") and self.row is not None:
            self.cell = [tag, ""]
        elif tag == "br" and self.cell is not None:
            self.cell[1] += "\n"

    def handle_endtag(self, tag):
        if tag == "table":
            self.depth -= 1
        elif tag == "tr" and self.row is not None:
            self.tables[-1].append(self.row)
            self.row = None
        elif tag in ("td", "th") and self.cell is not None:
            self.row.append((self.cell[0], self.cell[1].strip()))
            self.cell = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell[1] += data


def page_rows(page_id, html_text):
    parser = _Tables()
    parser.feed(html_text)
    out = []
    for t_no, rows in enumerate(parser.tables, start=1):
        header = next(([c for _, c in r] for r in rows if r and all(t == "th" for t, _ in r)), [])
        data = [r for r in rows if any(t == "td" for t, _ in r)]
        for r_no, r in enumerate(data, start=1):
            cells = [c for _, c in r]
            out.append((page_id, t_no, r_no, header, cells))
    return out, len(parser.tables)


def clean(text):
    if text is None:
        return None
    lines = [re.sub(r"\(.*\)", "", line) for line in text.split("\n")]
    return "\n".join(lines).strip()


def number(text):
    t = clean(text)
    if t is None:
        return None
    t = t.replace("−", "-")
    return float(t) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t) else None


def climate(rows):
    for page_id, t_no, r_no, header, cells in rows:
        if {"Country", "City", "Year"} <= set(header):
            def cell(name):
                i = header.index(name) if name in header else -1
                return cells[i] if 0 <= i < len(cells) else None
            yield page_id, t_no, r_no, {c: cell(c) for c in ["Country", "City"] + NUMERIC}


def clean_rows(rows):
    out = []
    for page_id, t_no, r_no, raw in climate(rows):
        country, city = clean(raw["Country"]), clean(raw["City"])
        nums = [number(raw[c]) for c in NUMERIC]
        if country and city and all(v is not None for v in nums):
            out.append((page_id, t_no, r_no, country, city, *nums))
    return out
