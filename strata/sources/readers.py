"""Readers for landed files: delimited text, parquet and line-delimited JSON.

Every reader scans all given files in one job and keeps the landed file's
name per row (``_metadata.file_name``) when asked, so lineage needs no
per-file loop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import decode_uri_path
from strata.functions.names import check_unique, sanitize_name
from strata.operators.documents import parsed as parsed_json

# Candidate delimiters tried in order when detecting a text file's delimiter.
DEFAULT_DELIMITERS = (",", ";", "|", "\t")


def first_line(data: bytes, encoding: str = "utf-8") -> str:
    """The first line of a text file's head; a line break inside double quotes
    does not end the line."""
    text = data.decode(encoding, errors="replace")
    quoted = False
    for i, ch in enumerate(text):
        if ch == '"':
            quoted = not quoted
        elif ch == "\n" and not quoted:
            return text[:i].rstrip("\r")
    return text.rstrip("\r")


def _through_first_line(stream, chunk: int = 1 << 16) -> bytes:
    """The content of a stream up to a chunk that holds a line break outside quotes, or all of it."""
    data, quotes = [], 0
    while block := stream.read(chunk):
        data.append(block)
        for piece in block.split(b"\n")[:-1]:
            quotes += piece.count(b'"')
            if quotes % 2 == 0:
                return b"".join(data)
        quotes += block.rsplit(b"\n", 1)[-1].count(b'"')
    return b"".join(data)


def header_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """``file_path, file_name, header``: the first line of every text file.

    Files are listed by the executors (the listing reads no content) and each
    task reads its files only as far as the first line goes, so finding headers
    costs the same for a kilobyte and a terabyte of text.
    """
    from strata.sources.files import _arrow_fs

    listing = spark.read.format("binaryFile").load(paths).select(F.col("path").alias("file_path"))

    def heads(batches):
        import pandas as pd

        for pdf in batches:
            out = []
            for path in pdf["file_path"]:
                fs, local = _arrow_fs(path)
                with fs.open_input_stream(local) as fh:
                    data = _through_first_line(fh)
                out.append((path, path.rsplit("/", 1)[-1], first_line(data)))
            yield pd.DataFrame(out, columns=["file_path", "file_name", "header"])

    return listing.mapInPandas(heads, "file_path string, file_name string, header string")


def _outside_quotes(text: Column) -> Column:
    """The text with double-quoted sections removed."""
    return F.regexp_replace(text, r'"[^"]*"', "")


def detect_delimiter(headers: DataFrame, candidates: tuple[str, ...] = DEFAULT_DELIMITERS, header: str = "header") -> DataFrame:
    """Add ``delimiter`` and ``column_count`` to a frame of header lines.

    The delimiter is the first candidate that occurs outside double quotes
    (so it splits the header into more than one column), else the last
    candidate; the count is one more than its occurrences outside quotes.
    """
    bare = _outside_quotes(F.col(header))
    choice = None
    for d in candidates:
        hit = F.instr(bare, d) > 0
        choice = F.when(hit, F.lit(d)) if choice is None else choice.when(hit, F.lit(d))
    choice = choice.otherwise(F.lit(candidates[-1]))
    out = headers.withColumn("delimiter", choice)
    occurrences = F.length(bare) - F.length(F.replace(bare, F.col("delimiter"), F.lit("")))
    return out.withColumn("column_count", (occurrences + 1).cast("int"))


def read_delimited(
    spark: SparkSession,
    paths: list[str],
    sep: str = ",",
    encoding: str = "UTF-8",
    multiline: bool = True,
    with_file_name: bool = False,
) -> DataFrame:
    """Read delimited text files with a header row into string columns.

    Empty fields read NULL; other values are kept exactly as written (no
    trimming). ``multiline`` allows quoted line breaks inside values but makes
    each file one task; turn it off for large single-line exports so Spark can
    split them. Names are upper-cased and cleaned; a header that appears twice
    gets its 0-based position appended (Spark does this while reading), so
    both copies survive. All files must share the header; see
    :func:`read_delimited_grouped` for mixed headers.
    """
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(paths)
    )
    names = [sanitize_name(c.upper()) for c in df.columns]
    check_unique(names)
    cols = [F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, names)]
    if with_file_name:
        cols.append(decode_uri_path(F.col("_metadata.file_name")).alias("file_name"))
    out = df.select(*cols)
    return out


def read_delimited_grouped(
    spark: SparkSession,
    paths: list[str],
    candidates: tuple[str, ...] = DEFAULT_DELIMITERS,
    with_file_name: bool = False,
) -> DataFrame:
    """Read text files whose delimiters and headers differ.

    Spark maps CSV columns by position, so files are grouped by (delimiter,
    header) first; each group is one scan, and the groups are united by name.
    The header list is metadata (one short line per file) and is read back
    to plan the scans.
    """
    found = detect_delimiter(header_lines(spark, paths), candidates).collect()
    groups: dict[tuple[str, str], list[str]] = {}
    for row in found:
        groups.setdefault((row["delimiter"], row["header"]), []).append(row["file_path"])
    frames = [
        read_delimited(spark, files, sep=d, with_file_name=with_file_name) for (d, _), files in sorted(groups.items())
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_parquet(spark: SparkSession, paths: list[str], with_file_name: bool = False) -> DataFrame:
    """Read parquet files whose schemas differ: columns are united (missing ones
    read NULL) and names cleaned with case kept."""
    df = spark.read.option("mergeSchema", True).parquet(*paths)
    names = [sanitize_name(c) for c in df.columns]
    check_unique(names)
    cols = [F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, names)]
    if with_file_name:
        cols.append(decode_uri_path(F.col("_metadata.file_name")).alias("file_name"))
    return df.select(*cols)


def read_json(spark: SparkSession, paths: list[str], schema: T.StructType, with_file_name: bool = False) -> DataFrame:
    """Read line-delimited JSON with a given schema; lines that are not valid
    JSON are left out. Keys match exactly (case-sensitive); top-level names
    are cleaned.

    Lines are read as text, checked with a JSON parse and converted with the
    schema, so a truncated line is dropped rather than turned into a row of
    NULLs.
    """
    lines = spark.read.text(paths)
    valid = lines.where(parsed_json("value").isNotNull())
    extra = [decode_uri_path(F.col("_metadata.file_name")).alias("file_name")] if with_file_name else []
    parsed = valid.select(F.from_json("value", schema).alias("j"), *extra)
    parsed = parsed.select("j.*", *(["file_name"] if with_file_name else []))
    names = [sanitize_name(c) for c in parsed.columns]
    check_unique(names)
    return parsed.toDF(*names)
