"""Small zipped workbooks, written by the tests."""

import io
import zipfile

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PACKAGE = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def inline(*texts: str | None) -> str:
    """Cells without positions that hold texts; None is an empty cell."""
    return "".join("<c/>" if t is None else f'<c t="inlineStr"><is><t>{t}</t></is></c>' for t in texts)


def workbook(sheets: dict[str, str], shared: list[str] = (), from_1904: bool = False) -> bytes:
    """A workbook of sheets given as the XML of their rows, and shared texts given as XML."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
        zf.writestr("xl/workbook.xml", f'<workbook {MAIN} {RELS}><workbookPr date1904="{int(from_1904)}"/><sheets>{names}</sheets></workbook>')
        targets = "".join(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1))
        zf.writestr("xl/_rels/workbook.xml.rels", f"<Relationships {PACKAGE}>{targets}</Relationships>")
        if shared:
            zf.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{''.join(f'<si>{s}</si>' for s in shared)}</sst>")
        for i, rows in enumerate(sheets.values(), 1):
            zf.writestr(f"xl/worksheets/sheet{i}.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()
