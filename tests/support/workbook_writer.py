"""Build minimal .xlsx workbooks for tests."""

import io
import zipfile
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Cell styles by index: general, built-in date, custom date, and number with a quoted literal.
STYLES_XML = f"""<styleSheet xmlns="{MAIN_NS}">
<numFmts><numFmt numFmtId="164" formatCode="dd\\/mm\\/yyyy hh:mm"/>
<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def _relationships_xml(*targets):
    relationships = "".join(
        f'<Relationship Id="r{index}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{relationships}</Relationships>'


def _sheet_xml(rows_xml):
    return f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'


def build_xlsx_package(rows_xml, shared_strings_xml="", from_1904=False):
    """Build a workbook from its first sheet's row XML, stored after a dummy sheet in the zip."""
    parts = {
        "_rels/.rels": _relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{MAIN_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            '<sheets><sheet name="Export" sheetId="2" r:id="r1"/>'
            '<sheet name="Notes" sheetId="1" r:id="r0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/styles.xml": STYLES_XML,
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NS}">{shared_strings_xml}</sst>',
        "xl/worksheets/sheet1.xml": _sheet_xml(
            '<row r="1"><c r="A1"><v>99</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": _sheet_xml(rows_xml),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _column_letters(index):
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _cell_xml(address, value):
    if isinstance(value, str):
        text = escape(value, {"\r": "&#13;"})
        return f'<c r="{address}" t="inlineStr"><is><t>{text}</t></is></c>'
    if isinstance(value, bool):
        return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, datetime):
        serial = (value - datetime(1899, 12, 30)) / timedelta(days=1)
        return f'<c r="{address}" s="1"><v>{serial}</v></c>'
    return f'<c r="{address}"><v>{value}</v></c>'


def build_workbook(grid):
    """Build a workbook from rows of Python values, omitting cells that are ``None``."""
    rows = []
    for row_number, row in enumerate(grid, start=1):
        non_null = [
            (index, value) for index, value in enumerate(row) if value is not None
        ]
        cells = "".join(
            _cell_xml(f"{_column_letters(index)}{row_number}", value)
            for index, value in non_null
        )
        rows.append(f'<row r="{row_number}">{cells}</row>')
    return build_xlsx_package("".join(rows))


def build_export(sessions, **marks_by_member):
    """Build a workbook with a column per (start, title) session and a row of marks per member."""
    start_times, titles = zip(*sessions)
    member_rows = [[name, *row] for name, row in marks_by_member.items()]
    return build_workbook(
        [
            ["Name", *start_times],
            [None, *titles],
            *member_rows,
            ["*Attendance is provisional"],
        ]
    )
