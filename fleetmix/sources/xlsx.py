"""Extract cell text from an `.xlsx` workbook's first sheet. Runs in tasks, one file at a time."""

import io
import posixpath
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

Sheet = dict[int, dict[int, str]]

_CHUNK_BYTES = 2**14
_MAX_COLUMNS = 2**14
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    struct.error,
    zlib.error,
)


def parse_first_sheet(content: bytes) -> Sheet | None:
    """Return cell text by row (1-based) and column (0-based), or None if the file is unreadable.

    Leading and trailing spaces and tabs are stripped. Empty cells and empty rows are omitted.
    """
    try:
        with ZipFile(io.BytesIO(content)) as archive:
            return _read_first_sheet(archive)
    except _CORRUPT_FILE_ERRORS:
        return None


def _read_first_sheet(archive: ZipFile) -> Sheet:
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    rels = _read_relationships(archive, workbook_path)
    first_sheet = ElementTree.fromstring(archive.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    (rel_id,) = (value for key, value in first_sheet.items() if key.endswith("}id"))
    shared_strings = []
    if "sharedStrings" in rels:
        shared_strings = [
            _parse_rich_text(item)
            for item in _iter_elements(archive, rels["sharedStrings"], "}si")
        ]

    sheet, row_number = {}, 0
    for row in _iter_elements(archive, rels[rel_id], "}row"):
        row_number = int(row.get("r", row_number + 1))
        cells, column_index = {}, -1
        for cell in row:
            cell_ref = cell.get("r")
            column_index = (
                _parse_column_index(cell_ref.rstrip("0123456789"))
                if cell_ref
                else column_index + 1
            )
            if text := _get_cell_text(cell, shared_strings).strip(" \t"):
                cells[column_index] = text
        if cells:
            sheet[row_number] = cells
    return sheet


def _read_relationships(archive: ZipFile, part_path: str) -> dict[str, str]:
    """Return the target paths of a package part's relationships, keyed by both ID and type."""
    folder, name = posixpath.split(part_path)
    rels_xml = archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    rels = {}
    for rel in ElementTree.fromstring(rels_xml):
        target = posixpath.normpath(
            posixpath.join("/", folder, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _iter_elements(archive: ZipFile, part_path: str, tag: str) -> Iterator[Element]:
    """Yield a part's `tag` elements in chunks, avoiding `iterparse`'s per-node Python overhead."""
    builder = ElementTree.TreeBuilder()
    root = builder.start("top", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part_path) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            node = root
            # Only a node's last child can still be partially parsed.
            while len(node) and not node.tag.endswith(tag):
                yield from _iter_outermost_elements(node[:-1], tag)
                del node[:-1]
                node = node[0]
    parser.close()
    yield from _iter_outermost_elements(root, tag)


def _iter_outermost_elements(nodes: Iterable[Element], tag: str) -> Iterator[Element]:
    for node in nodes:
        if node.tag.endswith(tag):
            yield node
        else:
            yield from _iter_outermost_elements(node, tag)


@lru_cache(_MAX_COLUMNS)
def _parse_column_index(letters: str) -> int:
    column_number = 0
    for letter in letters:
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1


def _get_cell_text(cell: Element, shared_strings: list[str]) -> str:
    cell_type = cell.get("t")
    for child in cell:
        if child.tag.endswith("}is"):
            return _parse_rich_text(child)
        if child.tag.endswith("}v") and child.text and cell_type != "e":
            if cell_type == "s":
                return shared_strings[int(child.text)]
            if cell_type == "b":
                return "TRUE" if child.text == "1" else "FALSE"
            return child.text
    return ""


def _parse_rich_text(element: Element) -> str:
    """Concatenate text runs, skipping phonetic hints and decoding escapes such as `_x000D_`."""
    text = ""
    for run in element:
        if run.tag.endswith("}t"):
            text += run.text or ""
        elif not run.tag.endswith("}rPh"):
            text += "".join(
                node.text or "" for node in run.iter() if node.tag.endswith("}t")
            )
    if "_x" not in text:
        return text
    return re.sub("_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)
