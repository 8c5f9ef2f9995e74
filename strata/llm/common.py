"""Helpers shared by the operators: written intermediate tables and Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import run_dir

#: Column that tells rows apart whose ids are equal or null.
ROW = "_row_number"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage, so a lost executor costs one read instead of the whole
    chain, and fixes values that a recomputation could change (row numbers).
    """
    spark = df.sparkSession
    path = run_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """Write each row of ``docs`` as the struct ``document``, with a number of its own in the column ``ROW``."""
    return written(docs.select(F.monotonically_increasing_id().alias(ROW), F.struct("*").alias("document")), "numbered")


def binary_column(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One binary value per row: ``sizes`` consecutive elements of ``data`` each."""
    offsets = np.zeros(len(sizes) + 1, dtype=np.int64)
    np.cumsum(np.asarray(sizes, dtype=np.int64) * data.itemsize, out=offsets[1:])
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    ).cast(pa.binary())


def binary_values(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated elements of a binary column without nulls, and each row's number of them."""
    values = column.to_pylist()
    width = np.dtype(dtype).itemsize
    sizes = np.fromiter((len(v) // width for v in values), dtype=np.int64, count=len(values))
    return np.frombuffer(b"".join(values), dtype=dtype), sizes


def runs(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Cut rows into consecutive runs of about ``most`` elements; a longer row is a run of its own."""
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield slice(first, last)
        first = last
