"""Pure-Python reference for the workbook jobs, with its own naive workbook reader."""

import io
import re
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal
from xml.dom import minidom
from turnout.queries.statements import load_statement

RUN_DATE = date(2025, 12, 15)


def read_cells(content):
    """Return {(row, column): (type, value)} for the first sheet, or None if not a workbook."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        exists = f"xl/{part}" in archive.namelist()
        return (
            minidom.parse(archive.open(f"xl/{part}")).getElementsByTagName(tag)
            if exists
            else []
        )

    def get_text(node, tag):
        return "".join(
            n.data for leaf in node.getElementsByTagName(tag) for n in leaf.childNodes
        )

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheet_path = targets[
        find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    ].removeprefix("/xl/")
    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    format_ids = [
        xf.getAttribute("numFmtId")
        for xf in find_elements("styles.xml", "cellXfs")[0].childNodes
    ]
    from_1904 = (
        find_elements("workbook.xml", "workbookPr")[0].getAttribute("date1904") == "1"
    )
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
    cells = {}
    for cell in find_elements(sheet_path, "c"):
        cell_type = cell.getAttribute("t")
        value = get_text(cell, "v") or get_text(cell, "t")
        value = shared_strings[int(value)] if cell_type == "s" else value
        if not value or cell_type == "e":
            continue
        typed_value = {"": "number", "b": "boolean"}.get(cell_type, "text"), value
        if not cell_type and format_ids[int(cell.getAttribute("s") or 0)] in (
            "22",
            "164",
        ):
            typed_value = "datetime", f"{epoch + timedelta(float(value), 0.5):%F %T}"
        letters, row_number = re.fullmatch(
            r"(\D+)(\d+)", cell.getAttribute("r")
        ).groups()
        column = sum(
            (ord(letter) - 64) * 26**n for n, letter in enumerate(reversed(letters))
        )
        cells[int(row_number) - 1, column - 1] = typed_value
    return cells


def _parse_session_date(header):
    match = re.fullmatch(
        r"(\d{4}-\d\d-\d\d([ T](?!24)\d\d:\d\d(:\d\d)?)?)(\.\d+)?", header
    )
    try:
        return match and datetime.fromisoformat(match[1]).date()
    except ValueError:
        return None


def _parse_mark(value):
    is_number = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value, re.ASCII
    )
    return int(Decimal(value)) if is_number and abs(Decimal(value)) < 2**63 else 0


class ParsedExport:
    """A workbook's parse status, session columns, members and attendance marks."""

    def __init__(self, content):
        self.cells = read_cells(content)
        values = {
            position: value
            for position, (_, value) in sorted((self.cells or {}).items())
        }
        headers = {column: value for (row, column), value in values.items() if row == 0}
        name_column = next(
            (column for column, header in headers.items() if header == "Name"), None
        )
        self.sessions = {
            column: (values.get((1, column), "nan").strip().rstrip("*").strip(), day)
            for column, header in headers.items()
            if (day := _parse_session_date(header))
        }
        self.members = {
            row: value
            for (row, column), value in values.items()
            if row > 1 and column == name_column and not value.startswith("*Attendance")
        }
        self.marks = [
            ((member, *session), _parse_mark(values.get((row, column), "")))
            for column, session in self.sessions.items()
            for row, member in self.members.items()
        ]
        error_checks = {
            "unreadable": self.cells is None,
            "no_sessions": not self.sessions,
            "no_name_column": name_column is None,
        }
        self.status = next(
            (status for status, failed in error_checks.items() if failed), "ok"
        )
