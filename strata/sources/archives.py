"""Zip archives unpacked in parallel: one task per archive batch, members
filtered by extension and renamed by rule."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

MAX_NAME_LENGTH = 256
NAMING_RULES = ("member", "zip.ext", "zip_member")


def member_name(archive: str, member: str, rule: str) -> str:
    """New name of an unpacked member.

    ``member`` keeps the member's own name; ``zip.ext`` gives the archive's
    name with the member's extension; ``zip_member`` joins the archive name
    (without extension) and the member name with '_'. Names are cut to 256
    characters.
    """
    stem = archive.rsplit(".", 1)[0] if "." in archive else archive
    base = posixpath.basename(member)
    if rule == "member":
        name = base
    elif rule == "zip.ext":
        ext = base.rsplit(".", 1)[-1] if "." in base else ""
        name = f"{stem}.{ext}" if ext else stem
    elif rule == "zip_member":
        name = f"{stem}_{base}"
    else:
        raise ValueError(f"unknown naming rule {rule!r}")
    return name[:MAX_NAME_LENGTH]


def expand_archives(spark: SparkSession, paths: list[str] | str, keep_extension: str = "", rule: str = "member") -> DataFrame:
    """``archive, name, content`` of every kept member of every zip archive.

    ``keep_extension`` ('' keeps all) is compared ignoring case. Directory
    entries are skipped.
    """
    if rule not in NAMING_RULES:
        raise ValueError(f"unknown naming rule {rule!r}")
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    ext = keep_extension.lower()

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                archive = path.rsplit("/", 1)[-1]
                rows = []
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    for info in z.infolist():
                        if info.is_dir() or not info.filename.lower().endswith(ext):
                            continue
                        rows.append((archive, member_name(archive, info.filename, rule), z.read(info)))
                yield pd.DataFrame(rows, columns=["archive", "name", "content"])

    return files.mapInPandas(unpack, "archive string, name string, content binary")
