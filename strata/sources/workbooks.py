"""XLSX workbooks decoded in parallel.

Workbooks are read as binary files by the executors and decoded with a small
standard-library cell reader inside ``mapInPandas``: the first sheet's first
row is the header and every cell is returned as text. Two passes keep memory
flat: the first reads only the header rows (to fix the output schema), the
second emits data rows already aligned to the united header.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.functions.names import check_unique, positional_duplicates, sanitize_name

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(_REL)
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.findall("m:si", _NS)]


def _text_of(item) -> str:
    """Text of a string item: its own text or its rich-text runs, not phonetic hints."""
    parts = [t.text or "" for t in item.findall("m:t", _NS)]
    parts += [t.text or "" for t in item.findall("m:r/m:t", _NS)]
    return "".join(parts)


def iter_sheet_rows(content: bytes, header_only: bool = False) -> Iterator[list[str | None]]:
    """Rows of the first sheet as lists of text cells.

    A missing cell, or a cell without a value, is None; a text cell holding
    empty text is ''.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        with z.open(_first_sheet_path(z)) as sheet:
            row_tag = f"{{{_NS['m']}}}row"
            cell_tag = f"{{{_NS['m']}}}c"
            for _, el in ET.iterparse(sheet, events=("end",)):
                if el.tag != row_tag:
                    continue
                cells: dict[int, str | None] = {}
                for i, c in enumerate(el.iter(cell_tag)):
                    ref = c.get("r")
                    idx = _col_index(ref) if ref else i
                    kind = c.get("t")
                    if kind == "inlineStr":
                        inline = c.find("m:is", _NS)
                        value = _text_of(inline) if inline is not None else None
                    else:
                        v = c.find("m:v", _NS)
                        raw = v.text if v is not None else None
                        if raw is None:
                            value = None
                        elif kind == "s":
                            value = strings[int(raw)]
                        elif kind == "b":
                            value = "TRUE" if raw == "1" else "FALSE"
                        else:
                            value = raw
                    cells[idx] = value
                el.clear()
                width = max(cells) + 1 if cells else 0
                yield [cells.get(i) for i in range(width)]
                if header_only:
                    return


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            first = next(iter_sheet_rows(content, header_only=True), [])
            out.append((path, [h if h is not None else "" for h in first]))
        yield pd.DataFrame(out, columns=["path", "header"])


def clean_header(raw: list[str]) -> list[str]:
    """Upper-case, number repeated names by position, then clean."""
    return [sanitize_name(n) for n in positional_duplicates([h.upper() for h in raw])]


def read_xlsx(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Decode workbooks into ``file_name`` plus one text column per header name.

    Columns are the union of all workbooks' cleaned headers in first-seen
    order; a workbook lacking a column reads NULL there. Empty cells are NULL.
    """
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    heads = files.mapInPandas(_headers, "path string, header array<string>").collect()
    columns: list[str] = []
    per_file: dict[str, list[str]] = {}
    for row in sorted(heads, key=lambda r: r["path"]):
        cleaned = clean_header(list(row["header"]))
        check_unique(cleaned, "header")
        per_file[row["path"]] = cleaned
        for c in cleaned:
            if c not in columns:
                columns.append(c)
    schema = T.StructType(
        [T.StructField("file_name", T.StringType())] + [T.StructField(c, T.StringType()) for c in columns]
    )
    layout = spark.sparkContext.broadcast(per_file)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                header = layout.value[path]
                pos = {c: i for i, c in enumerate(header)}
                rows = []
                name = path.rsplit("/", 1)[-1]
                for i, cells in enumerate(iter_sheet_rows(content)):
                    if i == 0:
                        continue
                    rows.append([name] + [cells[pos[c]] if c in pos and pos[c] < len(cells) else None for c in columns])
                    if len(rows) >= 10_000:
                        yield pd.DataFrame(rows, columns=schema.fieldNames(), dtype=object)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=schema.fieldNames(), dtype=object)

    return files.mapInPandas(decode, schema)
