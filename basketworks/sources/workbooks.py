"""Reading order-system workbooks (.xlsx) on the executors.

Workbooks come as (path, content) rows, from a folder or a table. Each is decoded
inside a ``mapInPandas`` task, one file at a time, so files are decoded in parallel
and nothing passes through the driver. A file that is no workbook fails the job. Only the first sheet is read, with its first row as the header. The
decoder reads the Office Open XML parts directly: shared and inline strings,
sparse cells, numbers, booleans, and dates stored as serial day numbers.
Columns are matched to the target schema by header; a header the schema lacks is
ignored, and a schema column the sheet lacks is null, like an empty text.
"""

from __future__ import annotations

import datetime
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Day 0 of spreadsheet serial dates (the 1900 date system, leap-year bug included).
SERIAL_EPOCH = datetime.datetime(1899, 12, 30)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """Text of a string item: its own, or that of its formatted runs (phonetic hints left out)."""
    return "".join(t.text or "" for path in (f"{MAIN}t", f"{MAIN}r/{MAIN}t") for t in node.findall(path))


def _number(text: str) -> int | float:
    return int(text) if text.lstrip("-").isdigit() else float(text)


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    first = book.find(f"{MAIN}sheets/{MAIN}sheet")
    rel_id = first.get(f"{REL}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def sheet_rows(content: bytes) -> list[list]:
    """Cell values of the first sheet, row by row (None for empty cells)."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{MAIN}si")]
    sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    for row in sheet.iter(f"{MAIN}row"):
        cells = {}
        for c in row.iter(f"{MAIN}c"):
            kind, v = c.get("t"), c.find(f"{MAIN}v")
            if kind == "s":
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                value = _text(c.find(f"{MAIN}is"))
            elif v is None or v.text is None:
                value = None
            elif kind == "b":
                value = v.text == "1"
            elif kind in ("str", "e"):
                value = v.text
            else:
                value = _number(v.text)
            cells[_column_index(c.get("r"))] = None if value == "" else value
        width = max(cells, default=-1) + 1
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _convert(value, kind: T.DataType):
    if value is None:
        return None
    if isinstance(kind, T.StringType):
        if isinstance(value, float) and value.is_integer():
            return str(int(value))
        return str(value)
    if isinstance(kind, (T.LongType, T.IntegerType)):
        return value if isinstance(value, int) else int(float(value))
    if isinstance(kind, T.DoubleType):
        return float(value)
    if isinstance(kind, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        stamp = SERIAL_EPOCH + datetime.timedelta(days=value) if isinstance(value, (int, float)) else pd.Timestamp(value).to_pydatetime()
        return stamp.date() if isinstance(kind, T.DateType) else stamp
    return value


def workbook_rows(files: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed rows of the first sheet of every file in ``files`` (path, content), with the path
    as ``source_file``. The names of ``schema`` are the sheet's headers."""
    fields = {f.name: f.dataType for f in schema.fields}

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = sheet_rows(bytes(content))
                names = [str(h).strip() for h in rows[0]] if rows else []
                records = []
                for cells in rows[1:]:
                    record = dict.fromkeys(fields)
                    for name, value in zip(names, cells):
                        if name in fields:
                            record[name] = _convert(value, fields[name])
                    record["source_file"] = path
                    records.append(record)
                # Object columns keep 64-bit ids beside nulls exact.
                yield pd.DataFrame(records, columns=[*fields, "source_file"], dtype=object)

    out_schema = T.StructType([*schema.fields, T.StructField("source_file", T.StringType())])
    return files.select("path", "content").mapInPandas(decode, out_schema)


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Rows of the first sheet of every .xlsx file in ``folder``."""
    return workbook_rows(spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder), schema)
