"""Builders for `.xlsx` test files, and a naive reader that shares no code with the library's."""

import html
import io
import re
import unicodedata
import zipfile
from collections.abc import Sequence
from string import ascii_uppercase

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"'
_RELATIONSHIPS_URI = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_RELATIONSHIPS_XMLNS = f'xmlns:r="{_RELATIONSHIPS_URI}"'
_SHEET_TEMPLATE = f"<worksheet {_MAIN_XMLNS}><sheetData>{{}}</sheetData></worksheet>"

FUEL_HEADER = ("UF", "Município", "Combustível", "Qtd. Veículos")
TYPE_HEADER = ("UF", "Município", "Tipo Veículo", "Qtd. Veículos")


def make_workbook(rows: Sequence[Sequence], shared: bool = True) -> bytes:
    """Build a workbook with `rows` on its first sheet. Cells whose value is None are omitted."""
    shared_strings, xml = [], []
    for row_number, row in enumerate(rows, 1):
        xml.append(f'<row r="{row_number}">')
        for column, value in zip(ascii_uppercase, row):
            cell_ref = f"{column}{row_number}"
            if isinstance(value, str):
                text = f'<t xml:space="preserve">{html.escape(value)}</t>'
                if shared:
                    xml.append(
                        f'<c r="{cell_ref}" t="s"><v>{len(shared_strings)}</v></c>'
                    )
                    shared_strings.append(f"<si>{text}</si>")
                else:
                    xml.append(f'<c r="{cell_ref}" t="inlineStr"><is>{text}</is></c>')
            elif value is not None:
                xml.append(f'<c r="{cell_ref}"><v>{value}</v></c>')
        xml.append("</row>")
    return make_workbook_from_xml("".join(xml), "".join(shared_strings))


def make_workbook_from_xml(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook whose first sheet is stored as `sheet2.xml`, after a dummy `sheet1.xml`."""

    def build_relationships(*targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_URI}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets, 1)
        )
        namespace = f"{_SCHEMA_BASE_URL}/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{"".join(entries)}</Relationships>'

    sheets = '<sheet name="Data" sheetId="2" r:id="rId2"/><sheet name="X" sheetId="1" r:id="rId1"/>'
    dummy_row = '<row r="2"><c r="D2"><v>999</v></c></row>'
    parts = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f"<workbook {_MAIN_XMLNS} {_RELATIONSHIPS_XMLNS}><sheets>{sheets}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "worksheets/sheet2.xml"),
            ("sharedStrings", "/xl/sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": _SHEET_TEMPLATE.format(dummy_row),
        "xl/worksheets/sheet2.xml": _SHEET_TEMPLATE.format(rows_xml),
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def naive_read_rows(content: bytes) -> dict[int, dict[str, str]] | None:
    """Return the first sheet's trimmed, non-empty cells, keyed by row number and column letter."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    target = re.search(
        rf'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    cell_pattern = r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>'
    rows = {}
    for column, row_number, attributes, body in re.findall(
        cell_pattern, parts[f"xl/{target}"], re.S
    ):
        if 't="s"' in attributes:
            body = shared_strings[int(re.sub("<.*?>", "", body))]
        if text := html.unescape(re.sub("<.*?>", "", body)).strip(" \t"):
            rows.setdefault(int(row_number), {})[column] = text
    return rows


def naive_parse_headers(rows: dict[int, dict[str, str]]) -> dict[str, str]:
    """Map each column letter to its normalized header."""
    normalized, headers = [], {}
    for column, header in rows.get(1, {}).items():
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFD", header)
            if not unicodedata.combining(c)
        )
        normalized.append("_".join(re.findall("[a-z0-9]+", unaccented.lower())))
        occurrences = normalized.count(normalized[-1])
        headers[column] = normalized[-1] + (
            f"_{occurrences}" if occurrences > 1 else ""
        )
    return headers


def naive_parse_number(text: str | None) -> float | None:
    try:
        return float(text) if set(text) <= set("0123456789+-.eE") else None
    except (TypeError, ValueError):
        return None


def naive_extract_year(file_name: str) -> str | None:
    return next(iter(re.findall("[0-9]{4}", file_name)), None)
