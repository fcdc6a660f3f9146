"""Decoding .xlsx workbooks on the executors."""

import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from botrecon.sources.workbooks import read_workbooks

SHEET = (
    '<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>CPT</t></is></c></row>'
    '<row r="2"><c r="A2"><v>40123456</v></c><c r="B2" t="s"><v>2</v></c><c r="C2" t="inlineStr"><is><t>99213</t></is></c></row>'
    '<row r="4"><c r="A4" t="s"><v>3</v></c><c r="C4"><v>99215</v></c></row>'
    "</sheetData></worksheet>"
)
SHARED = (
    '<?xml version="1.0" encoding="UTF-8"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
    "<si><t>INVNUM</t></si><si><t>PAYER</t></si><si><t>ORVANE HEALTH PLAN </t></si><si><r><t>0401</t></r><r><t>23456</t></r></si></sst>"
)
WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
    '<sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
)
RELS = (
    '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
    "</Relationships>"
)


def test_xlsx_rows_with_shared_inline_and_skipped_cells(spark):
    folder = tempfile.mkdtemp(prefix="botrecon-xlsx-")
    with zipfile.ZipFile(os.path.join(folder, "Q_Inbound_12012022_0001.xlsx"), "w") as zf:
        zf.writestr("xl/workbook.xml", WORKBOOK)
        zf.writestr("xl/_rels/workbook.xml.rels", RELS)
        zf.writestr("xl/sharedStrings.xml", SHARED)
        zf.writestr("xl/worksheets/sheet1.xml", SHEET)
    rows = read_workbooks(spark, folder, ["INVNUM", "PAYER", "CPT", "MISSING"], glob="*.xlsx").collect()
    got = sorted(tuple(r) for r in rows)
    assert got == [
        ("Q_Inbound_12012022_0001.xlsx", 2, "40123456", "ORVANE HEALTH PLAN ", "99213", None),
        ("Q_Inbound_12012022_0001.xlsx", 4, "040123456", None, "99215", None),
    ]


def test_files_are_decoded_by_several_tasks(spark):
    folder = tempfile.mkdtemp(prefix="botrecon-xlsx-")
    for n in range(12):
        with zipfile.ZipFile(os.path.join(folder, f"Q_Inbound_12012022_{n:04d}.xlsx"), "w") as zf:
            zf.writestr("xl/workbook.xml", WORKBOOK)
            zf.writestr("xl/_rels/workbook.xml.rels", RELS)
            zf.writestr("xl/sharedStrings.xml", SHARED)
            zf.writestr("xl/worksheets/sheet1.xml", SHEET)
    rows = read_workbooks(spark, folder, ["INVNUM"], glob="*.xlsx").select("source_file", F.spark_partition_id().alias("task")).collect()
    assert len(rows) == 24 and len({r["task"] for r in rows}) > 1
