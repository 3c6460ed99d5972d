"""Build minimal XLSX workbooks for tests."""

import io
import zipfile
from typing import NamedTuple
from xml.sax.saxutils import escape

HEADERS = ["DATE", "STORE_NBR", "LYLTY_CARD_NBR", "PROD_NAME", "PROD_QTY", "TOT_SALES"]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCell(NamedTuple):
    """A cell defined by its type attribute and inner XML."""

    kind: str
    xml: str


def _letters(column_index):
    return (_letters(column_index // 26 - 1) if column_index >= 26 else "") + chr(
        ord("A") + column_index % 26
    )


def make_workbook(
    rows, shared_strings=False, addresses=True, damage=lambda sheet_xml: sheet_xml
) -> bytes:
    """Return XLSX bytes with `rows` in the first listed sheet, which is stored after an empty notes sheet."""
    shared_string_items = []

    def to_raw_cell(value):
        if isinstance(value, RawCell):
            return value
        if not isinstance(value, str):
            return RawCell("n", f"<v>{value!r}</v>")
        text_xml = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared_strings:
            return RawCell("inlineStr", f"<is>{text_xml}</is>")
        shared_string_items.append(f"<si>{text_xml}</si>")
        return RawCell("s", f"<v>{len(shared_string_items) - 1}</v>")

    def format_address_attr(address):
        return f' r="{address}"' if addresses else ""

    rows_xml = ""
    for row_number, row in enumerate(rows, 1):
        cells = [
            (f"{_letters(index)}{row_number}", to_raw_cell(value))
            for index, value in enumerate(row)
            if value is not None
        ]
        cells_xml = "".join(
            f'<c{format_address_attr(address)} t="{cell.kind}">{cell.xml}</c>'
            for address, cell in cells
        )
        rows_xml += f"<row{format_address_attr(row_number)}>{cells_xml}</row>"

    parts = {
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets><sheet name="lines" sheetId="2" r:id="b"/>'
            '<sheet name="notes" sheetId="1" r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships xmlns="{_PACKAGE_RELS_NS}">'
            f'<Relationship Id="a" Type="{_DOCUMENT_RELS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{_DOCUMENT_RELS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{_DOCUMENT_RELS_NS}/sharedStrings" Target="sharedStrings.xml"/></Relationships>'
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": damage(
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_string_items)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for part_name, part_xml in parts.items():
            archive.writestr(part_name, part_xml)
    return buffer.getvalue()
