"""Builders for small test workbooks, and a reference reader for the two feeds that shares no code with the library."""

from __future__ import annotations

import html
import io
import re
import zipfile
from collections.abc import Sequence
from datetime import datetime, timedelta

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)


def build_workbook(
    rows: Sequence[Sequence[str | float | None]], inline: bool = False
) -> bytes:
    """Build a workbook with ``rows`` in its first sheet, omitting cells whose value is ``None``."""
    shared_strings, rows_xml = [], ""
    for row_num, row in enumerate(rows, 1):
        cells_xml = ""
        for column, value in zip("ABCDEFGH", row):
            if isinstance(value, str) and inline:
                cells_xml += f'<c r="{column}{row_num}" t="inlineStr"><is><t>{html.escape(value)}</t></is></c>'
            elif isinstance(value, str):
                cells_xml += (
                    f'<c r="{column}{row_num}" t="s"><v>{len(shared_strings)}</v></c>'
                )
                shared_strings.append(f"<si><t>{html.escape(value)}</t></si>")
            elif value is not None:
                cells_xml += f'<c r="{column}{row_num}"><v>{value}</v></c>'
        rows_xml += f'<row r="{row_num}">{cells_xml}</row>'
    return build_workbook_from_xml(rows_xml, "".join(shared_strings))


def build_workbook_from_xml(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook from ``<row>`` and ``<si>`` elements, with a second sheet stored before the first."""
    parts = {
        "xl/worksheets/sheet1.xml": f"""<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>
            <row r="2"><c r="H2"><v>1</v></c></row></sheetData></worksheet>""",
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        "xl/workbook.xml": f"""<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>
            <sheet name="data" sheetId="2" r:id="rId2"/><sheet name="notes" sheetId="1" r:id="rId1"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_PACKAGE_RELATIONSHIPS_NS}">
            <Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet2.xml"/>
            <Relationship Id="rId3" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>
            </Relationships>""",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def terminal_rows(name: str, content: bytes) -> list[tuple] | None:
    """Parse a terminal workbook into staging rows, or return ``None`` if the file is not accepted."""

    def parse_row(cells: dict) -> tuple:
        return tuple(
            _parse_text(cells.pop(column, None), max_len)
            for column, max_len in zip("ABCD", (10, 20, 20, 100))
        )

    return _parse_staging_rows(name, content, "terminals", parse_row)


def blacklist_rows(name: str, content: bytes) -> list[tuple] | None:
    """Parse a blacklist workbook into staging rows, or return ``None`` if the file is not accepted."""

    def parse_row(cells: dict) -> tuple:
        return _parse_text(cells.pop("B", None), 20), _parse_excel_datetime(
            cells.pop("A", None)
        )

    return _parse_staging_rows(name, content, "passport_blacklist", parse_row)


def _parse_staging_rows(
    name: str, content: bytes, prefix: str, parse_row
) -> list[tuple] | None:
    if not name.startswith(prefix):
        return None
    try:
        file_date = datetime.strptime(name.rsplit(".", 1)[0].split("_")[-1], "%d%m%Y")
        sheet = _read_first_sheet(content)
        rows = [(*parse_row(cells), file_date, name) for cells in sheet]
    except (ValueError, zipfile.BadZipFile):
        return None
    has_extra_cells = any(sheet)
    return None if has_extra_cells else rows


def _read_first_sheet(content: bytes) -> list[dict]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    target = re.search(
        rf'Id="{rel_id}"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = [
        _strip_tags(item)
        for item in re.findall("<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""))
    ]
    rows: dict[str, dict] = {}
    for column, row_num, attrs, inner_xml in re.findall(
        r'<c r="([A-Z]+)(\d+)"(.*?)>(.*?)</c>', parts[f"xl/{target}"]
    ):
        text = _strip_tags(inner_xml)
        value = (
            shared_strings[int(text)]
            if 't="s"' in attrs
            else text if "inlineStr" in attrs else float(text)
        )
        rows.setdefault(row_num, {})[column] = value
    return [cells for row_num, cells in rows.items() if row_num != "1"]


def _strip_tags(xml: str) -> str:
    return html.unescape(re.sub("<.*?>", "", xml))


def _parse_text(value: str | None, max_len: int) -> str | None:
    if value is not None and len(value.strip()) > max_len:
        raise ValueError(value)
    return value and value.strip()


def _parse_excel_datetime(value: str | float | None) -> datetime | None:
    if isinstance(value, str):
        return datetime.strptime(
            value.strip(), "%Y-%m-%d %H:%M:%S" if ":" in value else "%Y-%m-%d"
        )
    return (
        None
        if value is None
        else datetime(1899, 12, 30) + timedelta(seconds=round(value * 86_400))
    )
