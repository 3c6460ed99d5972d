"""Parse the cells of a workbook's first sheet. This is the only Python code that runs per record."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa

# A cell as (text, number). At most one is set; both are None for booleans, errors and ISO dates.
Cell = tuple[str | None, str | None]

ROW_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "sheet_row": pa.int32(),
        "texts": pa.list_(pa.string()),
        "numbers": pa.list_(pa.string()),
        "rejection": pa.string(),
    }
)
_ROWS_PER_BATCH = 10_000
# _xHHHH_ escapes encode control characters (invalid in XML) and underscores that would otherwise start an escape.
_ESCAPED_CHAR_PATTERN = re.compile("_x(00[01][0-9A-Fa-f]|005[Ff])_")


class MissingHeadersError(ValueError):
    """Raised when row 1 of the sheet is missing a required header."""


def _read_first_sheet_path_and_shared_strings(
    workbook: zipfile.ZipFile,
) -> tuple[str, list[str]]:
    relationships = ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    part_paths = {
        rel: posixpath.normpath(posixpath.join("/xl", rel.get("Target")))[1:]
        for rel in relationships
    }
    sheet = ElementTree.fromstring(workbook.read("xl/workbook.xml")).find(
        "{*}sheets/{*}sheet"
    )
    [rel_id] = [value for name, value in sheet.items() if name.endswith("}id")]
    [sheet_path] = [path for rel, path in part_paths.items() if rel.get("Id") == rel_id]
    shared_string_paths = [
        path
        for rel, path in part_paths.items()
        if rel.get("Type").endswith("/sharedStrings")
    ]
    return sheet_path, [
        _text(item)
        for path in shared_string_paths
        for item in ElementTree.fromstring(workbook.read(path))
    ]


def _text(item: ElementTree.Element) -> str:
    # Rich text is split into runs ("r"); phonetic hints ("rPh") are not part of the cell value.
    nodes = (
        node
        for child in item
        if not child.tag.endswith("}rPh")
        for node in child.iter()
    )
    text = "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    return _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cells(
    row: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> dict[int, Cell]:
    cells, column = {}, 0
    for cell in row.findall(namespace + "c"):
        column = _parse_column_number(cell.get("r", "")) or column + 1
        cell_type = cell.get("t", "n")
        value = cell.findtext(namespace + "v")
        if (
            cell_type == "inlineStr"
            and (inline_string := cell.find(namespace + "is")) is not None
        ):
            cells[column] = (_text(inline_string), None)
        elif cell_type == "s" and value:
            cells[column] = (shared_strings[int(value)], None)
        elif value:
            cells[column] = (
                value if cell_type == "str" else None,
                value if cell_type == "n" else None,
            )
    return cells


def _iter_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, Cell]]]:
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        sheet_path, shared_strings = _read_first_sheet_path_and_shared_strings(workbook)
        row_number = 0
        for _, element in ElementTree.iterparse(workbook.open(sheet_path)):
            if element.tag.endswith("}row"):
                prev_row_number, row_number = row_number, int(
                    element.get("r", row_number + 1)
                )
                if not prev_row_number < row_number < 2**31:
                    raise ValueError(f"row {row_number} follows row {prev_row_number}")
                yield row_number, _parse_cells(
                    element, element.tag.removesuffix("row"), shared_strings
                )
                element.clear()


def read_columns(
    content: bytes, headers: Sequence[str]
) -> list[tuple[int, list[Cell]]]:
    """Return each data row's number and its cells under `headers`, skipping rows where all of those are empty."""
    rows = _iter_sheet_rows(content)
    row_number, header_cells = next(rows, (0, {}))
    column_by_header = {
        text: column
        for column, (text, _) in reversed(header_cells.items())
        if row_number == 1
    }
    if missing := [header for header in headers if header not in column_by_header]:
        raise MissingHeadersError(", ".join(missing))
    columns = [column_by_header[header] for header in headers]
    return [
        (n, [cells.get(column, (None, None)) for column in columns])
        for n, cells in rows
        if cells.keys() & columns
    ]


def unpack(
    files: Iterator[pa.RecordBatch], headers: Sequence[str], rejections_only: bool
) -> Iterator[pa.RecordBatch]:
    """Parse (file_name, content) into ROW_SCHEMA rows. A file with any parse error yields only one rejection row."""
    buffer = []
    for batch in files:
        for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            if not (content := content.as_py()):
                reason = (
                    "empty file"
                    if content == b"" or name.lower().endswith(".xlsx")
                    else "not an .xlsx file"
                )
                buffer.append({"file_name": name, "rejection": reason})
                continue
            try:
                rows = read_columns(content, headers)
                for row_number, cells in [] if rejections_only else rows:
                    texts, numbers = zip(*cells)
                    buffer.append(
                        {
                            "file_name": name,
                            "sheet_row": row_number,
                            "texts": texts,
                            "numbers": numbers,
                        }
                    )
            except MissingHeadersError as error:
                buffer.append(
                    {"file_name": name, "rejection": f"missing headers: {error}"}
                )
            except MemoryError:
                raise
            except Exception as error:
                # Corrupt files can raise almost any exception from the zip, zlib and XML readers.
                buffer.append(
                    {
                        "file_name": name,
                        "rejection": f"unreadable: {type(error).__name__}: {error}",
                    }
                )
            if len(buffer) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, ROW_SCHEMA)
                buffer = []
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, ROW_SCHEMA)
