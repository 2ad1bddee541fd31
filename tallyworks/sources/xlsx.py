"""Parse an xlsx file into string cells. Header handling, casting and validation happen in Spark.

This module is shipped to the executors as is, so it must import only the standard library.
"""

import io
import posixpath
import re
import zipfile
from string import ascii_uppercase, digits
from xml.etree.ElementTree import Element, fromstring, iterparse

# OOXML escapes for control characters, and for a literal underscore that would look like an escape.
_ESCAPED = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")
_LAST_COLUMN = 16_384


def read_sheets(content: bytes, only: str | None = None) -> list[tuple[str, list]]:
    """Return ``(name, rows)`` for each worksheet, or just for the one named ``only``.

    A row is ``(row_no, cells)``, with cells from column A to the last non-empty one. Empty and
    error cells are ``None``, and empty rows are skipped. Raises an exception if the file is not
    a complete workbook.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if archive.testzip() is not None:
            raise zipfile.BadZipFile("a part of the file is damaged")
        [workbook_part] = [
            part
            for rel_type, part in _read_relationships(archive, "").values()
            if rel_type == "officeDocument"
        ]
        relationships = _read_relationships(archive, workbook_part)
        shared_strings = [
            _text(item)
            for rel_type, part in relationships.values()
            if rel_type == "sharedStrings"
            for item in fromstring(archive.read(part))
        ]
        sheets = []
        for sheet in fromstring(archive.read(workbook_part)).iterfind(
            "{*}sheets/{*}sheet"
        ):
            [rel_id] = [value for key, value in sheet.items() if key.endswith("}id")]
            rel_type, part = relationships[rel_id]
            entry = archive.getinfo(part)
            if rel_type == "worksheet" and only in (None, sheet.get("name")):
                with archive.open(entry) as source:
                    sheets.append(
                        (sheet.get("name"), list(_rows(source, shared_strings)))
                    )
        return sheets


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the type and target archive path of each of a part's relationships, keyed by ID."""
    folder, name = posixpath.split(part)
    return {
        rel.attrib["Id"]: (
            rel.attrib["Type"].rpartition("/")[2],
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in fromstring(
            archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
    }


def _rows(source, shared_strings: list[str]):
    row_no = 0
    for _, row in iterparse(source):
        if not row.tag.endswith("}row"):
            continue
        cell_tag, value_tag = (row.tag.removesuffix("row") + name for name in "cv")
        row_no = int(row.get("r", row_no + 1))
        values, column = {}, 0
        for cell in row.findall(cell_tag):
            address = cell.get("r")
            column = _parse_column_number(address) if address else column + 1
            if value := _value(cell, cell.findtext(value_tag), shared_strings):
                values[column] = value
        if values:
            yield row_no, [values.get(number) for number in range(1, max(values) + 1)]
        row.clear()


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip(digits):
        number = number * 26 + ascii_uppercase.index(letter) + 1
    if not 0 < number <= _LAST_COLUMN:
        raise ValueError(f"no such cell: {address}")
    return number


def _value(
    cell: Element, raw_value: str | None, shared_strings: list[str]
) -> str | None:
    """Return a cell's value as a string. Formulas are not evaluated; the cached result is used."""
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        return "".join(_text(item) for item in cell if item.tag.endswith("}is"))
    if cell_type == "e" or not raw_value:
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    return raw_value


def _text(item: Element) -> str:
    """Extract the string from a plain or rich text element, skipping phonetic runs."""
    fragments = (
        node.text or ""
        for child in item
        if not child.tag.endswith("}rPh")
        for node in child.iter()
        if node.tag.endswith("}t")
    )
    return _ESCAPED.sub(lambda match: chr(int(match[1], 16)), "".join(fragments))
