"""Spreadsheet workbooks (``.xlsx``) as a table source.

Files are listed and read by Spark's ``binaryFile`` source, so each task
opens its own files; a small parser (``zipfile`` + ``xml``) turns the named
sheet into rows inside ``mapInPandas``.  Columns are named by position, as
the sheets carry no reliable header.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# The parser runs in worker processes; shipping this module's code with the task
# lets workers run it without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{MAIN_NS}t"))


def sheet_rows(content: bytes, sheet: str | None = None) -> list[list[str | None]]:
    """Cell texts of one sheet (the first when ``sheet`` is None), row by row, by column position."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        sheets = wb.find(f"{MAIN_NS}sheets").findall(f"{MAIN_NS}sheet")
        chosen = next((s for s in sheets if sheet is None or s.get("name") == sheet), None)
        if chosen is None:
            return []
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{PKG_REL_NS}Relationship")
                      if r.get("Id") == chosen.get(f"{REL_NS}id"))
        path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        shared = []
        if "xl/sharedStrings.xml" in names:
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall(f"{MAIN_NS}si")]
        data = ElementTree.fromstring(z.read(path)).find(f"{MAIN_NS}sheetData")
    out = []
    for row in data.findall(f"{MAIN_NS}row"):
        cells: dict[int, str | None] = {}
        for c in row.findall(f"{MAIN_NS}c"):
            kind, v = c.get("t"), c.find(f"{MAIN_NS}v")
            if kind == "s":
                value = shared[int(v.text)] if v is not None else None
            elif kind == "inlineStr":
                value = _text(c.find(f"{MAIN_NS}is"))
            else:
                value = v.text if v is not None else None
            cells[_column_index(c.get("r"))] = value
        width = max(cells) + 1 if cells else 0
        out.append([cells.get(i) for i in range(width)])
    return out


def read_workbooks(spark: SparkSession, path_glob: str, columns: Sequence[str], sheet: str | None = None,
                   header_rows: int = 1) -> DataFrame:
    """One row per sheet row of every matching workbook: ``file``, ``row_no`` (1-based, after the
    header rows) and the first ``len(columns)`` cells as text, named by position."""
    cols = list(columns)
    schema = "file string, row_no int, " + ", ".join(f"`{c}` string" for c in cols)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            records = []
            for path, content in zip(batch["path"], batch["content"]):
                for i, row in enumerate(sheet_rows(bytes(content), sheet)[header_rows:]):
                    cells = (row + [None] * len(cols))[:len(cols)]
                    if any(x not in (None, "") for x in cells):
                        records.append([path, i + 1, *cells])
            yield pd.DataFrame(records, columns=["file", "row_no", *cols])

    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    return files.mapInPandas(parse, schema)
