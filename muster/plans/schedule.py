"""Published site schedules, extracted from stored calendar pages.

Pages are ordinary (often malformed) HTML, which Spark's XML functions
reject, so the extraction runs as a ``mapInPandas`` step: each task parses
the pages of its partition with the standard library's tolerant HTML
parser and emits one row per table row.  Everything after that is plain
DataFrame work.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from muster.functions import calendar

SCHEDULE_CLASS = "schedule-grid"

ROW_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])


class _TableRows(HTMLParser):
    """Collects the rows of the first table whose class contains ``css_class``.

    Cells end at the next cell or row even when their closing tag is
    missing; nested markup contributes only its text; nested tables inside
    the schedule are read as cell text.
    """

    def __init__(self, css_class: str):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.depth = 0          # table nesting depth inside the schedule table
        self.done = False
        self.rows: list[list[str]] = []
        self.row: list[str] | None = None
        self.cell: list[str] | None = None

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row.append("".join(self.cell).strip())
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if self.depth == 0:
                classes = (dict(attrs).get("class") or "").split()
                if self.css_class in classes:
                    self.depth = 1
                return
            self.depth += 1
            return
        if self.depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self.row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is None:
                self.row = []
            self.cell = []

    def handle_endtag(self, tag):
        if self.done or self.depth == 0:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.done = True
            return
        if self.depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self.depth >= 1 and self.cell is not None and not self.done:
            self.cell.append(data)

    def finish(self) -> list[list[str]]:
        if self.depth and not self.done:
            self._close_row()
        return self.rows


def table_rows(html: str | None, css_class: str = SCHEDULE_CLASS) -> list[list[str]]:
    """Rows (lists of cell texts) of the first table with ``css_class``."""
    if not html:
        return []
    parser = _TableRows(css_class)
    parser.feed(html)
    parser.close()
    return parser.finish()


def _extract(css_class: str):
    def run(batches):
        for pdf in batches:
            out_ids, out_nos, out_cells = [], [], []
            for page_id, html in zip(pdf["page_id"], pdf["html"]):
                for i, cells in enumerate(table_rows(html, css_class), start=1):
                    out_ids.append(page_id)
                    out_nos.append(i)
                    out_cells.append(cells)
            yield pd.DataFrame({"page_id": pd.Series(out_ids, dtype="int64"),
                                "row_no": pd.Series(out_nos, dtype="int32"),
                                "cells": pd.Series(out_cells, dtype="object")})
    return run


def schedule_rows(pages: DataFrame, css_class: str = SCHEDULE_CLASS) -> DataFrame:
    """One row per ``tr`` of each page's schedule table, cells in order.

    The parsing code is shipped to the executors by value, so they need
    only pandas and the standard library, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return pages.select("page_id", "html").mapInPandas(_extract(css_class), ROW_SCHEMA)


WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def schedule_entries(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Schedule rows naming a site and a weekday, with the page's region and quarter."""
    day = F.lower(F.element_at("cells", 2))
    dow = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), day).cast("int")
    entries = (rows.where(F.size("cells") >= 2)
               .select("page_id", F.element_at("cells", 1).alias("ao"), dow.alias("iso_dow"))
               .where(F.col("iso_dow") > 0))
    segment = F.element_at(F.split(F.col("url"), "/"), -1)
    parts = F.regexp_extract_all(segment, F.lit(r"^(\d{4})-[qQ]([1-4])$"), F.lit(1))
    year = F.regexp_extract(segment, r"^(\d{4})-[qQ]([1-4])", 1)
    q = F.regexp_extract(segment, r"^(\d{4})-[qQ]([1-4])", 2)
    quarter = F.when(F.size(parts) > 0,
                     F.make_date(year.cast("int"), (q.cast("int") - 1) * 3 + 1, F.lit(1)))
    page_info = pages.select("page_id", "region", quarter.alias("quarter"))
    return (entries.join(page_info, "page_id", "inner")
            .where(F.col("quarter").isNotNull())
            .select("region", "ao", "quarter", "iso_dow").distinct())


def schedule_adherence(entries: DataFrame, reports: DataFrame) -> DataFrame:
    """Scheduled (site, weekday, quarter) against sessions actually reported."""
    d = F.col("date")
    held = (reports.select("region", "ao", calendar.quarter_start(d).alias("quarter"),
                           calendar.iso_dow(d).alias("iso_dow"))
            .groupBy("region", "ao", "quarter", "iso_dow")
            .agg(F.count(F.lit(1)).alias("sessions_held")))
    quarter = F.col("quarter")
    first = F.pmod(F.col("iso_dow") - calendar.iso_dow(quarter), F.lit(7))      # days until that weekday
    weeks = F.floor((F.datediff(F.add_months(quarter, 3), quarter) - 1 - first) / 7) + 1
    return (entries.join(held, ["region", "ao", "quarter", "iso_dow"], "left")
            .select("region", "ao", "quarter", "iso_dow",
                    F.coalesce("sessions_held", F.lit(0)).cast("long").alias("sessions_held"),
                    weeks.cast("long").alias("weeks_in_quarter")))


__all__ = ["schedule_rows", "schedule_entries", "schedule_adherence", "table_rows"]
