"""File listings and file moves on any Hadoop-compatible file system.

Listings are DataFrames built by Spark's ``binaryFile`` source without reading
file contents, so a landing folder with millions of files is listed by the
executors, not by a driver-side loop.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import base_name, parent_folder


def list_files(spark: SparkSession, folder: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """``path, base_name, size, modified`` of every file under ``folder``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(folder)
    return df.select(
        F.col("path"),
        base_name("path").alias("base_name"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified"),
    )


def select_landing_files(listing: DataFrame, folder: str, prefix: str, fmt: str, path: str = "path") -> DataFrame:
    """Files directly in ``folder`` (exact, case-sensitive) whose base name starts
    with ``prefix`` and ends with ``'.' + fmt``, both ignoring case."""
    name = F.lower(base_name(path))
    return listing.where(
        (parent_folder(path) == F.lit(folder))
        & name.startswith(prefix.lower())
        & name.endswith("." + fmt.lower())
    )


def new_files(source: DataFrame, landed: DataFrame, load_type: str = "new_files", name: str = "base_name") -> DataFrame:
    """Source files not landed yet, by exact base name (``all_files`` keeps every source file)."""
    if load_type == "all_files":
        return source
    if load_type != "new_files":
        raise ValueError(f"unknown load type {load_type!r}")
    return source.join(landed.select(F.col(name)).distinct(), name, "left_anti")


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def folder_size(spark: SparkSession, path: str) -> int:
    """Total bytes under ``path``."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def move_files(spark: SparkSession, moves: list[tuple[str, str, str]]) -> None:
    """Move files given as (source path, target folder, file name).

    One file-system handle serves all moves and each target folder is created
    once. A name already taken in the target folder gets a short unique suffix,
    so an earlier archived copy is never replaced; a source that is already
    gone (moved by an earlier attempt) is skipped.
    """
    if not moves:
        return
    jvm = spark._jvm
    path_cls = jvm.org.apache.hadoop.fs.Path
    fs = path_cls(moves[0][0]).getFileSystem(spark._jsc.hadoopConfiguration())
    made: set[str] = set()
    for src, folder, name in moves:
        if folder not in made:
            fs.mkdirs(path_cls(folder))
            made.add(folder)
        if fs.rename(path_cls(src), path_cls(f"{folder}/{name}")):
            continue
        if not fs.exists(path_cls(src)):
            # Already moved, for example by an earlier attempt of the same batch.
            continue
        stem, dot, ext = name.rpartition(".")
        suffix = uuid.uuid4().hex[:8]
        alt = f"{stem}_{suffix}.{ext}" if dot else f"{name}_{suffix}"
        if not fs.rename(path_cls(src), path_cls(f"{folder}/{alt}")):
            raise OSError(f"could not move {src} to {folder}")


def _arrow_fs(uri: str):
    """A pyarrow file system and path for a URI or plain local path."""
    import pyarrow.fs as pafs

    if uri.startswith("file:"):
        local = uri[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), uri


def copy_files(spark: SparkSession, pairs: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Copy every ``src`` file to ``dst`` from the executors; returns ``src, dst, bytes``.

    Files stream through the tasks in chunks, never through the driver.
    """

    def copy(batches):
        import pandas as pd

        for pdf in batches:
            out = []
            for s, d in zip(pdf[src], pdf[dst]):
                sfs, spath = _arrow_fs(s)
                dfs, dpath = _arrow_fs(d)
                dfs.create_dir(dpath.rsplit("/", 1)[0], recursive=True)
                n = 0
                with sfs.open_input_stream(spath) as fin, dfs.open_output_stream(dpath) as fout:
                    while chunk := fin.read(8 << 20):
                        fout.write(chunk)
                        n += len(chunk)
                out.append((s, d, n))
            yield pd.DataFrame(out, columns=["src", "dst", "bytes"])

    return pairs.select(F.col(src).alias("src"), F.col(dst).alias("dst")).mapInPandas(
        copy, "src string, dst string, bytes bigint"
    )


def write_blobs(spark: SparkSession, blobs: DataFrame, folder: str, name: str = "name", content: str = "content") -> DataFrame:
    """Write each row's ``content`` bytes to ``<folder>/<name>`` from the executors."""

    def write(batches):
        import pandas as pd

        for pdf in batches:
            out = []
            for n, data in zip(pdf[name], pdf[content]):
                fs, path = _arrow_fs(f"{folder.rstrip('/')}/{n}")
                fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
                with fs.open_output_stream(path) as fh:
                    fh.write(bytes(data))
                out.append((n, len(data)))
            yield pd.DataFrame(out, columns=["name", "bytes"])

    return blobs.select(F.col(name).alias(name), F.col(content).alias(content)).mapInPandas(
        write, "name string, bytes bigint"
    )
