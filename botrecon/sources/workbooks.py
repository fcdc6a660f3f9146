"""Distributed decoding of spreadsheet work lists and reports.

Workbook files are rows of a DataFrame (``path``, ``content``), decoded on the
executors one file at a time.  A sheet is read as a stream, so memory holds a
file's bytes and its shared texts, never all of its rows.  Formats are told
apart by content, because zipped workbooks are often named ``.xls`` too.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import zipfile
from collections.abc import Iterable, Iterator
from functools import lru_cache
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
ROW, CELL, VALUE, INLINE, TEXT, RUN = (f"{MAIN}{tag}" for tag in ("row", "c", "v", "is", "t", "r"))
PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
LEGACY_MAGIC = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1"
ROWS_PER_BATCH = 5_000
# Control characters are written as _xHHHH_ in workbook texts.
ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")

Cell = str | int | float
Row = tuple[int, dict[int, Cell]]


@lru_cache(maxsize=None)
def _letters_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def column_index(ref: str) -> int:
    """Position from 0 of a cell reference such as ``AB12``."""
    return _letters_index(ref.rstrip("0123456789"))


def _text(node: ET.Element) -> str:
    """A plain or formatted text without its pronunciation hints."""
    text = "".join([t.text or "" for t in node if t.tag == TEXT] + [t.text or "" for run in node if run.tag == RUN for t in run if t.tag == TEXT])
    return ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


def _number(text: str) -> int | float:
    return int(text) if text.lstrip("+-").isdigit() else float(text)


def _cell(c: ET.Element, shared: list[str]) -> Cell | None:
    """A cell's text or number; None for an empty cell or an error value."""
    kind = c.get("t", "n")
    if kind == "inlineStr":
        inline = c.find(INLINE)
        return None if inline is None else _text(inline) or None
    value = c.findtext(VALUE)
    if value is None or value == "" or kind == "e":
        return None
    if kind == "s":
        return shared[int(value)] or None
    if kind == "b":
        return "TRUE" if value == "1" else "FALSE"
    if kind == "d":
        return value.replace("T", " ")[:19]
    return _number(value.strip()) if kind == "n" else value


def _sheet_path(zf: zipfile.ZipFile, sheet: str | None) -> str:
    sheets = ET.fromstring(zf.read("xl/workbook.xml")).findall(f"{MAIN}sheets/{MAIN}sheet")
    chosen = next((s for s in sheets if sheet is None or s.get("name") == sheet), None)
    if chosen is None:
        raise ValueError(f"sheet {sheet!r} not found")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels")).findall(f"{PKG}Relationship")
    target = next(r.get("Target") for r in rels if r.get("Id") == chosen.get(f"{REL}id"))
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def zipped_rows(content: bytes, sheet: str | None = None) -> Iterator[Row]:
    """Row number and non-empty cells by column of each row of one sheet; rows and cells without a position follow the one before."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            with zf.open("xl/sharedStrings.xml") as texts:
                for _, node in ET.iterparse(texts):
                    if node.tag == f"{MAIN}si":
                        shared.append(_text(node))
                        node.clear()
        number = 0
        with zf.open(_sheet_path(zf, sheet)) as rows:
            for _, node in ET.iterparse(rows):
                if node.tag != ROW:
                    continue
                number = int(node.get("r") or number + 1)
                cells: dict[int, Cell] = {}
                at = -1
                for c in node.findall(CELL):
                    ref = c.get("r")
                    at = column_index(ref) if ref else at + 1
                    value = _cell(c, shared)
                    if value is not None:
                        cells[at] = value
                node.clear()
                yield number, cells


def first_day(content: bytes) -> dt.datetime:
    """The day that a zipped workbook's dates count from."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        props = ET.fromstring(zf.read("xl/workbook.xml")).find(f"{MAIN}workbookPr")
    from_1904 = props is not None and props.get("date1904") in ("1", "true")
    return dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 30)


def sheet_rows(content: bytes, sheet: str | None = None) -> tuple[Iterator[Row], dt.datetime]:
    """The rows of a workbook's named (or first) sheet, and the day its dates count from."""
    if content[:8] == LEGACY_MAGIC:
        from botrecon.sources.legacy_workbooks import LegacyWorkbook

        book = LegacyWorkbook(content)
        return book.rows(sheet), book.first_day
    return zipped_rows(content, sheet), first_day(content)


def cell_text(value: Cell | None) -> str | None:
    """A cell as text: texts as written, whole numbers as digits only."""
    if value is None or isinstance(value, str):
        return value
    return str(int(value)) if value == math.floor(value) else repr(value)


def cell_time(value: Cell | None, start: dt.datetime) -> str | None:
    """A time cell as ``yyyy-MM-dd HH:mm:ss``, to the nearest second; texts as written."""
    if value is None or isinstance(value, str):
        return value
    return str(start + dt.timedelta(seconds=math.floor(value * 86_400 + 0.5)))


def table_rows(
    content: bytes, columns: dict[str, str], sheet: str | None = None, times: Iterable[str] = (), required: Iterable[str] = ()
) -> Iterator[dict[str, str | int | None]]:
    """The rows below a sheet's header, as ``row_no`` and the wanted columns by their header names.

    ``columns`` gives each header its name in the result.  Rows without any
    value are left out.  A sheet that is not empty must have the ``required``
    headers in row 1.
    """
    rows, start = sheet_rows(content, sheet)
    place: dict[str, int] | None = None
    times = set(times)
    for number, cells in rows:
        if not cells:
            continue
        if place is None:
            heads = {str(v).strip(): at for at, v in reversed(cells.items())} if number == 1 else {}
            lacking = [h for h in required if h not in heads]
            if lacking:
                raise ValueError(f"the header lacks {', '.join(lacking)}")
            place = {name: heads[h] for h, name in columns.items() if h in heads}
            if number == 1:
                continue
        found = {name: cells.get(at) for name, at in place.items()}
        yield {"row_no": number} | {n: cell_time(v, start) if n in times else cell_text(v) for n, v in found.items()}


def record_batches(records: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Records in batches of bounded size; keys that a record lacks are NULL."""
    held: list[dict] = []
    for record in records:
        held.append(record)
        if len(held) == ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def read_workbooks(spark: SparkSession, folder: str, columns: list[str], glob: str = "*.xls*", sheet: str | None = None) -> DataFrame:
    """Rows of every matching workbook in a folder (no recursion), columns picked by header name.

    Values are text as shown in the sheet; typing happens downstream with
    the same total parsers as every other input.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")
    return decode_workbooks(files, columns, sheet)


def decode_workbooks(files: DataFrame, columns: list[str], sheet: str | None = None) -> DataFrame:
    """``source_file``, ``row_no`` and the wanted columns of workbooks held as ``path`` and ``content``.

    Decoding takes far longer than reading, so the files stay in the many small partitions of their scan.
    """
    out = pa.schema([("source_file", pa.string()), ("row_no", pa.int64()), *[(c, pa.string()) for c in columns]])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                name = path.as_py().rsplit("/", 1)[-1]
                rows = table_rows(content.as_py(), {c: c for c in columns}, sheet)
                yield from record_batches(({"source_file": name} | r for r in rows), out)

    schema = StructType([StructField("source_file", StringType()), StructField("row_no", LongType()), *[StructField(c, StringType()) for c in columns]])
    return files.select("path", "content").mapInArrow(decode, schema)
