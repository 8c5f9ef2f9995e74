"""SAS datasets (``.sas7bdat``) decoded in parallel.

Each file is read by an executor as binary content and decoded in chunks with
pandas' SAS reader inside ``mapInPandas``; the driver only sees the variable
names (to fix one output schema). Every value comes back as text: blank
character values (SAS has no other missing text) become NULL, trailing blanks
are removed as the format stores them, numbers are written without a
trailing '.0'. A file without variables contributes no rows and no columns.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.functions.names import check_unique
from strata.sources.workbooks import clean_header

CHUNK_ROWS = 10_000


def _reader(content: bytes, chunksize: int | None = None):
    return pd.read_sas(io.BytesIO(content), format="sas7bdat", encoding="infer", chunksize=chunksize)


def variable_names(content: bytes) -> list[str]:
    """Variable names of a dataset, in order ([] for a dataset without variables)."""
    try:
        reader = _reader(content, chunksize=1)
    except pd.errors.EmptyDataError:
        return []
    try:
        return [n if isinstance(n, str) else n.decode("latin-1") for n in reader.column_names]
    finally:
        reader.close()


def _text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, bytes):
        v = v.decode("latin-1")
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return str(int(v)) if v.is_integer() else repr(v)
    if isinstance(v, pd.Timestamp):
        return v.isoformat(sep=" ")
    return str(v)


def read_sas(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Decode datasets into ``file_name`` plus one text column per variable.

    Columns are the union of the datasets' cleaned, upper-cased variable
    names in first-seen order; a dataset lacking one reads NULL there.
    """
    files = spark.read.format("binaryFile").load(paths).select("path", "content")

    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame(
                [(p, variable_names(c)) for p, c in zip(pdf["path"], pdf["content"])], columns=["path", "names"]
            )

    found = files.mapInPandas(names, "path string, names array<string>").collect()
    columns: list[str] = []
    per_file: dict[str, list[str]] = {}
    for row in sorted(found, key=lambda r: r["path"]):
        cleaned = clean_header(list(row["names"]))
        check_unique(cleaned, "variable")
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
                names_here = layout.value[path]
                if not names_here:
                    continue
                name = path.rsplit("/", 1)[-1]
                for chunk in _reader(content, chunksize=CHUNK_ROWS):
                    chunk.columns = names_here
                    out = pd.DataFrame({"file_name": [name] * len(chunk)})
                    for c in columns:
                        out[c] = [_text(v) for v in chunk[c]] if c in names_here else None
                    yield out.astype(object)

    return files.mapInPandas(decode, schema)
