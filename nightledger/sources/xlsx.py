"""Decode workbooks inside Spark tasks, since Spark has no XLSX reader.

This module only extracts sheet rows as strings; cleaning, casting and validation happen in Spark.
"""

from __future__ import annotations

import io
import itertools
import posixpath
import string
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

RECORD_COLUMNS = "file_name string, position array<bigint>, cells array<string>, numeric array<boolean>, damage string"

_RECORD_STRUCT = pa.struct(
    {
        "file_name": pa.string(),
        "position": pa.list_(pa.int64()),
        "cells": pa.list_(pa.string()),
        "numeric": pa.list_(pa.bool_()),
        "damage": pa.string(),
    }
)
_RECORDS_PER_BATCH = 10_000
_MAX_COLUMNS = 16_384
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def decode_workbooks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode batches of (file_name, content) into records.

    Each workbook yields a placeholder header record, then one record per data row. For a corrupt
    workbook, the last record holds the error message in ``damage``.
    """
    records = (
        record
        for batch in batches
        for name, content in zip(batch["file_name"], batch["content"])
        for record in _records(name.as_py(), content.as_py())
    )
    while chunk := list(itertools.islice(records, _RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _RECORD_STRUCT))


def _records(file_name: str, content: bytes) -> Iterator[tuple]:
    positions = itertools.count()
    yield file_name, [next(positions)], [], [], None
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as workbook:
            for cells in _iter_data_rows(workbook):
                values, numeric_flags = zip(
                    *(
                        cells.get(column_index, (None, False))
                        for column_index in range(max(cells) + 1)
                    )
                )
                yield file_name, [next(positions)], values, numeric_flags, None
    except _CORRUPT_FILE_ERRORS as error:
        yield file_name, [
            next(positions)
        ], [], [], f"the workbook is unreadable: {error!r}"


def _iter_data_rows(workbook: zipfile.ZipFile) -> Iterator[dict[int, tuple[str, bool]]]:
    """Yield the first sheet's rows as {column_index: (text, is_numeric)}, skipping row 1 and empty rows."""
    sheet_part, strings_part = _find_parts(workbook)
    shared_strings = (
        [
            _string_item_text(item)
            for item in _iter_elements(workbook, strings_part, "si")
        ]
        if strings_part
        else []
    )
    row_number = 0
    for row in _iter_elements(workbook, sheet_part, "row"):
        row_number = int(row.get("r", row_number + 1))
        cells, column_index = {}, -1
        for cell in row:
            column_index = (
                _parse_column_index(cell.get("r"))
                if "r" in cell.attrib
                else column_index + 1
            )
            text = _cell_text(cell, shared_strings)
            if text is not None:
                cells[column_index] = (text, cell.get("t", "n") == "n")
        if row_number > 1 and cells:
            yield cells


def _find_parts(workbook: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the ZIP paths of the first sheet and the shared strings. Sheet order may differ from storage order."""
    parts_by_id, strings_part = {}, None
    for relationship in _iter_elements(
        workbook, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        part = parts_by_id[relationship.get("Id")] = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            strings_part = part
    sheet_rel_ids = [
        value
        for sheet in _iter_elements(workbook, "xl/workbook.xml", "sheet")
        for name, value in sheet.items()
        if name.endswith("}id")
    ]
    return parts_by_id[sheet_rel_ids[0]], strings_part


def _iter_elements(
    workbook: zipfile.ZipFile, part: str, tag_name: str
) -> Iterator[Element]:
    """Yield a part's ``tag_name`` elements in any namespace, without loading the whole part into memory."""
    tag_suffix = "}" + tag_name
    with workbook.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _cell_text(cell: Element, shared_strings: list[str]) -> str | None:
    for child in cell:
        if child.tag.endswith("}is"):
            return _string_item_text(child)
        if child.tag.endswith("}v") and child.text is not None:
            return (
                shared_strings[int(child.text)] if cell.get("t") == "s" else child.text
            )
    return None


def _string_item_text(item: Element) -> str:
    """Concatenate a string item's plain text and rich text runs, ignoring phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += _string_item_text(child)
    return text


def _parse_column_index(address: str) -> int:
    """Return the zero-based column index of a cell address such as ``B7``."""
    column_number = 0
    for letter in address.rstrip(string.digits):
        column_number = 26 * column_number + string.ascii_uppercase.index(letter) + 1
    if not 1 <= column_number <= _MAX_COLUMNS:
        raise ValueError(f"bad cell address {address}")
    return column_number - 1
