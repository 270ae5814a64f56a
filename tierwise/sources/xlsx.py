"""Extract the cells of a workbook's first sheet. Type conversion is left to Spark."""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree import ElementTree

# Exceptions that reading a corrupt archive or malformed XML can raise.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
MAX_ROWS, MAX_COLUMNS = 2**31 - 1, 16_384

# Characters that are invalid in XML are escaped as _xHHHH_.
_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


class SheetRow(NamedTuple):
    """A row's cells as text, from column A through the last non-empty cell."""

    sheet_row: int
    cells: list[str | None]
    numeric: list[bool]


class Sheet(NamedTuple):
    """The non-empty rows of a worksheet, read lazily."""

    rows: Iterator[SheetRow]
    counts_from_1904: bool


def read_first_sheet(content: bytes) -> Sheet:
    """Open the first sheet of an ``.xlsx`` file. Opening or iterating may raise ``READ_ERRORS``."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    parts = _read_relationships(archive, workbook_part)
    sheet_attrs = {
        _strip_namespace(key): value
        for key, value in workbook.findall(".//{*}sheet")[0].items()
    }
    shared_strings = []
    if "sharedStrings" in parts:
        shared_strings = [
            _extract_text(item)
            for item in _iter_elements(archive, parts["sharedStrings"], "si")
        ]
    date1904_flags = [
        settings.get("date1904") for settings in workbook.findall("{*}workbookPr")
    ]
    rows = _iter_non_empty_rows(
        _iter_elements(archive, parts[sheet_attrs["id"]], "row"), shared_strings
    )
    return Sheet(rows, "1" in date1904_flags or "true" in date1904_flags)


def _iter_non_empty_rows(
    elements: Iterator[ElementTree.Element], shared_strings: list[str]
) -> Iterator[SheetRow]:
    row_number = 0
    for element in elements:
        row_number = int(element.get("r", row_number + 1))
        row = _read_row(element, row_number, shared_strings)
        if row.cells:
            yield row


def _strip_namespace(tag: str) -> str:
    return tag.rpartition("}")[2]


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive members that a part references, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag_name: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements with the given tag without keeping the whole document in memory."""
    tag_suffix = "}" + tag_name
    open_elements = [ElementTree.Element("document")]
    with archive.open(part) as stream:
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            if event == "start":
                open_elements.append(element)
            elif open_elements.pop().tag.endswith(tag_suffix):
                yield element
                open_elements[-1].clear()


def _extract_text(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich text string, excluding phonetic hints."""
    runs = (child for child in item if _strip_namespace(child.tag) in ("t", "r"))
    text = "".join(
        t.text or ""
        for run in runs
        for t in run.iter()
        if _strip_namespace(t.tag) == "t"
    )
    return _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(address: str) -> int:
    column_number = 0
    for letter in address.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    if not 0 < column_number <= MAX_COLUMNS:
        raise ValueError(f"no such cell: {address}")
    return column_number


def _read_row(
    row: ElementTree.Element, row_number: int, shared_strings: list[str]
) -> SheetRow:
    if not 0 < row_number <= MAX_ROWS:
        raise ValueError(f"no such row: {row_number}")
    namespace = row.tag.removesuffix("row")
    cell_values = {}
    numeric_columns = set()
    column = 0
    for cell in row.findall(namespace + "c"):
        address = cell.get("r")
        cell_type = cell.get("t", "n")
        column = _parse_column_number(address) if address else column + 1
        text = cell.findtext(namespace + "v")
        if cell_type == "inlineStr":
            text = "".join(map(_extract_text, cell.findall(namespace + "is")))
        elif cell_type == "s" and text:
            text = shared_strings[int(text)]
        elif cell_type == "b" and text:
            text = "TRUE" if text == "1" else "FALSE"
        elif cell_type == "n":
            numeric_columns.add(column)
        if text:
            cell_values[column] = text
    columns = range(1, max(cell_values, default=0) + 1)
    return SheetRow(
        row_number,
        [cell_values.get(c) for c in columns],
        [c in numeric_columns for c in columns],
    )
