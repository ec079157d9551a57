"""Workbook decoding on small files written by the test itself (all values are made up)."""

from __future__ import annotations

import datetime
import os
import zipfile

import pytest

from basketworks.operators import prepare
from basketworks.session import run_folder
from basketworks.sources.workbooks import read_workbooks, workbook_rows

CONTENT_TYPES = """<?xml version="1.0" encoding="UTF-8"?>
<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/xml"/>
</Types>"""
WORKBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Data" sheetId="1" r:id="rId7"/><sheet name="Other" sheetId="2" r:id="rId8"/></sheets></workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId8" Type="worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId7" Type="worksheet" Target="worksheets/sheet2.xml"/>
</Relationships>"""
SHARED = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>Đơn hàng</t></si><si><t>Sản phẩm</t></si><si><t>Ngày</t></si><si><t>Doanh thu</t></si>
<si><r><t>Son </t></r><r><t>Kem</t></r><rPh sb="0" eb="1"><t>hint</t></rPh></si><si><t>Cột lạ</t></si></sst>"""
SHEET = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c><c r="E1" t="s"><v>5</v></c></row>
<row r="2"><c r="A2"><v>9007199254740993</v></c><c r="B2" t="s"><v>4</v></c><c r="C2"><v>45292.5</v></c><c r="D2"><v>250000</v></c></row>
<row r="3"><c r="A3"><v>102</v></c><c r="B3" t="inlineStr"><is><t>--</t></is></c><c r="D3"><v>30000</v></c></row>
</sheetData></worksheet>"""
OTHER = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData/></worksheet>"""


def write_workbook(path):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", CONTENT_TYPES)
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml", SHARED)
        z.writestr("xl/worksheets/sheet2.xml", SHEET)
        z.writestr("xl/worksheets/sheet1.xml", OTHER)


def test_reads_first_sheet_by_header(spark):
    folder = run_folder(spark, "workbooks")
    local = folder.removeprefix("file:")
    os.makedirs(local, exist_ok=True)
    for name in ("a.xlsx", "b.xlsx"):
        write_workbook(os.path.join(local, name))
    rows = prepare.rename_headers(read_workbooks(spark, folder, prepare.EXPORT_SHEET)).collect()
    assert len(rows) == 4
    first = sorted((r for r in rows if r.order_id == 9007199254740993), key=lambda r: r.source_file)[0]
    assert first.product_name == "Son Kem" and first.revenue == 250000
    assert first.date == datetime.datetime(2024, 1, 1, 12, 0)
    second = [r for r in rows if r.order_id == 102][0]
    assert second.product_name == "--" and second.date is None and second.customer is None


def test_unreadable_workbook_fails(spark):
    files = spark.createDataFrame([("a.xlsx", bytearray(b"no workbook"))], "path string, content binary")
    with pytest.raises(Exception, match="not a zip file"):
        workbook_rows(files, prepare.EXPORT_SHEET).collect()


def test_rename_and_drop(spark):
    df = spark.createDataFrame([(1, "x", "Hủy")], ["Đơn hàng", "Sản phẩm", "T.trạng đ.hàng"])
    renamed = prepare.drop_unused(prepare.rename_headers(df))
    assert renamed.columns == ["order_id", "product_name", "order_status"]
