"""Reading one sheet of an Office Open XML workbook (.xlsx) into text cells.

A workbook is a zip archive: ``xl/workbook.xml`` names the sheets,
``xl/_rels/workbook.xml.rels`` maps them to their XML parts, and
``xl/sharedStrings.xml`` holds the shared strings.  Cells are read with
``iterparse``, so memory stays near the size of one row plus the strings.
Used inside ``mapInPandas`` over ``binaryFile`` rows; pickled by value.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree.ElementTree import iterparse

import pandas as pd
from pyspark import cloudpickle

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _text_of(elem) -> str:
    return "".join(t.text or "" for t in elem.iter(f"{MAIN}t"))


def sheet_part(archive: zipfile.ZipFile, sheet: str) -> str | None:
    """Path inside the archive of the sheet called ``sheet``, or None."""
    rel_id = None
    for _, elem in iterparse(archive.open("xl/workbook.xml")):
        if elem.tag == f"{MAIN}sheet" and elem.get("name") == sheet:
            rel_id = elem.get(f"{REL}id")
    if rel_id is None:
        return None
    for _, elem in iterparse(archive.open("xl/_rels/workbook.xml.rels")):
        if elem.tag == f"{PKG_REL}Relationship" and elem.get("Id") == rel_id:
            target = elem.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    return None


def shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    out = []
    for _, elem in iterparse(archive.open("xl/sharedStrings.xml")):
        if elem.tag == f"{MAIN}si":
            out.append(_text_of(elem))
            elem.clear()
    return out


def sheet_rows(content: bytes, sheet: str) -> Iterator[list[str | None]]:
    """Rows of the named sheet as lists of cell text (None for empty cells)."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    part = sheet_part(archive, sheet)
    if part is None:
        return
    strings = shared_strings(archive)
    for _, elem in iterparse(archive.open(part)):
        if elem.tag != f"{MAIN}row":
            continue
        cells: dict[int, str | None] = {}
        for pos, c in enumerate(elem.iter(f"{MAIN}c")):
            idx = _column_index(c.get("r")) if c.get("r") else pos
            kind = c.get("t", "n")
            v = c.find(f"{MAIN}v")
            if kind == "inlineStr":
                cells[idx] = _text_of(c.find(f"{MAIN}is")) if c.find(f"{MAIN}is") is not None else None
            elif v is None or v.text is None:
                cells[idx] = None
            elif kind == "s":
                cells[idx] = strings[int(v.text)]
            elif kind == "b":
                cells[idx] = "true" if v.text == "1" else "false"
            else:
                cells[idx] = v.text
        elem.clear()
        width = max(cells) + 1 if cells else 0
        yield [cells.get(i) for i in range(width)]


def sheet_reader(sheets: tuple[str, ...], columns: list[str]):
    """``mapInPandas`` function: binaryFile batches in, text cells of ``columns`` out.

    The first row of each of the ``sheets`` is its header; columns are matched by name, and
    a missing column gives nulls.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content, sheet in ((p, c, s) for p, c in zip(batch["path"], batch["content"]) for s in sheets):
                rows = sheet_rows(bytes(content), sheet)
                header = next(rows, None)
                if header is None:
                    continue
                where = {name: i for i, name in enumerate(header) if name is not None}
                chunk = []
                for row in rows:
                    chunk.append([row[where[c]] if c in where and where[c] < len(row) else None for c in columns]
                                 + [path])
                    if len(chunk) >= 50_000:
                        yield pd.DataFrame(chunk, columns=[*columns, "source_file"], dtype=object)
                        chunk = []
                if chunk:
                    yield pd.DataFrame(chunk, columns=[*columns, "source_file"], dtype=object)
    return read


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
