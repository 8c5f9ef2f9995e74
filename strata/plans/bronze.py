"""Loading landed files into bronze tables.

One run handles every matching file in the landing folder with one
multi-file scan and one merge (instead of a job per file): keyed tables get
the combined effect of upserting the files one after another, snapshot tables
replace exactly the partitions of the files in the batch. Loaded files move to
``processed/yyyy/MM/dd`` only after the table was written, so a failed run
loads them again and loses nothing.

A file that cannot be read stops the run there: the files before it are loaded
and archived, it and all later ones stay in place for the next run, and
:class:`LoadStopped` tells which file it was.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import archive_name, decode_uri_path, filename_load_date
from strata.functions.names import check_unique, sanitize_name
from strata.functions.values import surrogate_key
from strata.operators.merge import BRONZE_STAMPS, dedupe_latest, upsert_versions
from strata.operators.schema import LINEAGE_COLUMNS, new_columns, sync_columns
from strata.sources.catalog import (
    add_columns,
    append_rows,
    buckets_for,
    replace_partitions,
    table_buckets,
    table_exists,
    write_table,
)
from strata.sources.files import move_files
from strata.sources.keyed import keyed_rows, replace_buckets, touched_buckets, write_keyed
from strata.sources.readers import read_delimited_grouped, read_json
from strata.sources.workbooks import read_xlsx


@dataclass(frozen=True)
class LandedFile:
    name: str
    path: str
    is_dir: bool = False
    size: int = 0


def list_landed(spark: SparkSession, folder: str) -> list[LandedFile]:
    """Top-level entries of a landing folder (a landed extract may be a folder of parts)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith((".", "_")):
            continue
        is_dir = bool(st.isDirectory())
        size = int(fs.getContentSummary(st.getPath()).getLength()) if is_dir else int(st.getLen())
        out.append(LandedFile(name, st.getPath().toString(), is_dir, size))
    return sorted(out, key=lambda f: f.name)


def matching_files(files: list[LandedFile], prefix: str, fmt: str) -> list[LandedFile]:
    """Files whose name starts with ``prefix`` and ends with ``'.' + fmt``, ignoring case."""
    pre, ext = prefix.lower(), "." + fmt.lower()
    return [f for f in files if f.name.lower().startswith(pre) and f.name.lower().endswith(ext)]


def landed_name_column() -> Column:
    """Name of the landed file a row came from: a part file's folder, else the file."""
    path = F.col("_metadata.file_path")
    folder = F.regexp_extract(path, r"/([^/]+)/part-[^/]*$", 1)
    return decode_uri_path(F.when(folder != "", folder).otherwise(F.regexp_extract(path, r"([^/]+)$", 1)))


def archive_loaded(spark: SparkSession, files: list[LandedFile], run_date: _dt.date) -> None:
    """Move loaded files from ``.../unprocessed/`` to ``.../processed/yyyy/MM/dd/``.

    A file loaded again on the same day keeps the earlier archived copy and is
    archived under its name with a short unique suffix. Moves are metadata
    operations on the file system, issued from the driver.
    """
    day = run_date.strftime("%Y/%m/%d")
    moves = []
    for f in files:
        parent = f.path.rsplit("/", 1)[0]
        if "unprocessed" in parent:
            target_parent = parent.replace("unprocessed", f"processed/{day}")
        else:
            target_parent = f"{parent}/processed/{day}"
        moves.append((f.path, target_parent, f.name))
    move_files(spark, moves)


def stamp_landed_names(spark: SparkSession, folder: str, prefix: str, fmt: str, run_date: _dt.date) -> list[str]:
    """Rename waiting files that always arrive under one name, so that each delivery stays its own snapshot.

    ``report.json`` becomes ``report_<yyyyMMdd>.json``. Files whose name already
    holds a load date keep it. Raises FileExistsError, with nothing renamed, if
    an earlier delivery of that day still waits to be loaded. Returns the new names.
    """
    files = matching_files(list_landed(spark, folder), prefix, fmt)
    if not files:
        return []
    names = spark.createDataFrame([(i, f.name) for i, f in enumerate(files)], "place int, name string")
    undated = names.where(filename_load_date(F.col("name")) == "").select("place", archive_name("name", run_date).alias("stamped"))
    stamped = {r["place"]: r["stamped"] for r in undated.collect()}
    taken = {f.name for f in files} & set(stamped.values())
    if taken:
        raise FileExistsError(f"still waiting to be loaded: {sorted(taken)}")
    move_files(spark, [(files[i].path, files[i].path.rsplit("/", 1)[0], name) for i, name in stamped.items()])
    return sorted(stamped.values())


def name_glob(prefix: str, fmt: str) -> str:
    """A file-name glob matching ``<prefix>*.<fmt>`` in any letter case."""

    def chars(text: str) -> str:
        out = []
        for ch in text:
            if ch.isalpha():
                out.append(f"[{ch.lower()}{ch.upper()}]")
            elif ch in "*?[]{}\\":
                out.append("\\" + ch)
            else:
                out.append(ch)
        return "".join(out)

    return f"{chars(prefix)}*.{chars(fmt)}"


def scan_paths(
    files: list[LandedFile],
    folder: str | None,
    listed: list[LandedFile] | None,
    prefix: str | None = None,
    fmt: str | None = None,
) -> tuple[list[str], str | None]:
    """Paths (and a file-name glob) for one scan of the selected files.

    When the folder holds only plain files, the folder itself is scanned (one
    listing instead of one lookup per file), filtered by a case-insensitive
    glob unless every file was selected; otherwise the selected paths are
    listed one by one.
    """
    if folder and listed is not None and not any(f.is_dir for f in listed):
        if len(listed) == len(files):
            return [folder], None
        if prefix is not None and fmt is not None:
            return [folder], name_glob(prefix, fmt)
    return [f.path for f in files], None


def read_landed(
    spark: SparkSession,
    files: list[LandedFile],
    fmt: str,
    folder: str | None = None,
    listed: list[LandedFile] | None = None,
    prefix: str | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Rows of all files in one scan, with the landed file's name in ``__file``.

    JSON files are read with ``schema`` when given (lines that are not valid
    JSON are left out); without one Spark infers it, which costs a pass.
    """
    paths, glob = scan_paths(files, folder, listed, prefix, fmt)
    fmt = fmt.lower()
    if fmt == "parquet":
        reader = spark.read.option("mergeSchema", True)
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        df = reader.parquet(*paths)
        names = [sanitize_name(c) for c in df.columns]
        check_unique(names)
        return df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, names)], landed_name_column().alias("__file"))
    paths = [f.path for f in files] if glob else paths
    if fmt in ("csv", "txt"):
        # Files may differ in delimiter and header: each group is one scan.
        df = read_delimited_grouped(spark, paths, with_file_name=True)
        return df.withColumnRenamed("file_name", "__file")
    if fmt == "xlsx":
        return read_xlsx(spark, paths).withColumnRenamed("file_name", "__file")
    if fmt == "json":
        if schema is not None:
            return read_json(spark, paths, schema, with_file_name=True).withColumnRenamed("file_name", "__file")
        df = spark.read.option("mode", "DROPMALFORMED").json(paths)
        names = [sanitize_name(c) for c in df.columns]
        check_unique(names)
        return df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, names)], landed_name_column().alias("__file"))
    raise ValueError(f"unsupported landing format {fmt!r}")


def with_lineage(rows: DataFrame, now: _dt.datetime) -> DataFrame:
    """Lineage columns from the landed file name in ``__file``."""
    return rows.withColumns(
        {
            "raw_pk": surrogate_key(),
            "raw_filename": F.col("__file"),
            "raw_fileloaddate": filename_load_date(F.col("__file")),
            "raw_ingestiondtc": F.lit(now).cast("timestamp"),
            "raw_updatedtc": F.lit(None).cast("timestamp"),
            "raw_changestatus": F.lit("I"),
        }
    ).drop("__file")


def merge_keyed_batch(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    keys: list[str],
    order_within_file: list[Column],
    now: _dt.datetime,
    partitions: int | None = None,
    touched: list[int] | None = None,
) -> DataFrame:
    """Next state of a keyed bronze table after applying ``rows`` (carrying ``__file``).

    Rows with a NULL key are rejected; within a file the first row under
    ``order_within_file`` counts per key; files apply in order of load date,
    then file name. New columns widen the table first.

    With ``partitions`` (the table's bucket count) the batch is hashed on the
    keys once, which serves the per-file deduplication, the per-key version
    window and the join with the bucketed table alike. With ``touched`` (the
    buckets that ``rows`` fall into) only those buckets are read and returned.
    """
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    if partitions:
        rows = rows.repartition(partitions, *keys)
    rows = dedupe_latest(rows, [*keys, "__file"], order_within_file)
    batch = with_lineage(rows, now)
    source_cols = [c for c in batch.columns if c not in LINEAGE_COLUMNS]
    target = None
    if table_exists(spark, table):
        spelled = {c.lower(): c for c in spark.table(table).columns}
        batch = batch.toDF(*[spelled.get(c.lower(), c) for c in batch.columns])
        add_columns(spark, table, new_columns(spark.table(table).schema, batch.schema))
        target = keyed_rows(spark, table, touched)
    merged = upsert_versions(
        batch.drop("raw_changestatus", "raw_ingestiondtc", "raw_updatedtc"),
        target,
        keys,
        ["raw_fileloaddate", "raw_filename"],
        now,
        carried=("raw_filename", "raw_fileloaddate"),
        kept=("raw_pk",),
        stamps=BRONZE_STAMPS,
    )
    order = [c for c in (target.columns if target is not None else []) if c in merged.columns]
    order += [c for c in source_cols + list(LINEAGE_COLUMNS) if c not in order]
    return merged.select(*[f"`{c}`" for c in order])


def merge_into_table(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    keys: list[str],
    order_within_file: list[Column],
    root: str,
    now: _dt.datetime,
    buckets: int,
) -> None:
    """Merge landed ``rows`` into a keyed bronze table, created in ``buckets`` buckets if absent.

    Of an existing table only the buckets that the rows fall into are read and rewritten.
    """
    if table_exists(spark, table):
        n = table_buckets(spark, table) or buckets
        touched = touched_buckets(spark, table, rows, keys)
        if touched:
            merged = merge_keyed_batch(spark, rows, table, keys, order_within_file, now, partitions=n, touched=touched)
            replace_buckets(spark, table, merged, root, keys, touched)
    else:
        merged = merge_keyed_batch(spark, rows, table, keys, order_within_file, now, partitions=buckets)
        write_keyed(spark, table, merged, root, keys, buckets)


class LoadStopped(Exception):
    """A landed file could not be read. The files before it are loaded; it and all later ones wait for the next run."""

    def __init__(self, file: LandedFile, cause: Exception):
        super().__init__(f"{file.name}: {cause}")
        self.file = file


def in_load_order(spark: SparkSession, files: list[LandedFile]) -> list[LandedFile]:
    """Files by load date, then name: the order in which they count."""
    if not files:
        return []
    names = spark.createDataFrame([(i, f.name) for i, f in enumerate(files)], "place int, name string")
    return [files[r["place"]] for r in names.orderBy(filename_load_date(F.col("name")), "name").collect()]


def first_unreadable(files: list[LandedFile], read: Callable[[list[LandedFile]], DataFrame]) -> tuple[int, Exception] | None:
    """Place and error of the first file that cannot be read, or None.

    Halves what may hold it, so all files are read about twice at most.
    """

    def error_in(some: list[LandedFile]) -> Exception | None:
        try:
            read(some).write.format("noop").mode("overwrite").save()
        except (PySparkException, Py4JError) as error:
            return error
        return None

    error, first, last = error_in(files), 0, len(files)
    if error is None:
        return None
    while last - first > 1:
        middle = (first + last) // 2
        found = error_in(files[first:middle])
        first, last = (first, middle) if found else (middle, last)
    return first, error_in(files[first:last]) or error


def load_up_to_failure(
    spark: SparkSession,
    files: list[LandedFile],
    read: Callable[[list[LandedFile]], DataFrame],
    load: Callable[[list[LandedFile]], None],
) -> tuple[list[LandedFile], LoadStopped | None]:
    """``load`` all files, or those before the first unreadable one. Returns the loaded files and what stopped the run.

    Any failure that no single file explains is raised, with nothing loaded.
    """
    try:
        load(files)
        return files, None
    except (PySparkException, Py4JError):
        ordered = in_load_order(spark, files)
        found = first_unreadable(ordered, read)
        if found is None:
            raise
    place, cause = found
    if place:
        load(ordered[:place])
    return ordered[:place], LoadStopped(ordered[place], cause)


LOAD_LOG = "table_name string, started_dtc timestamp, file_name string, status string, file_rows bigint, table_rows bigint, error string"


def log_load(
    spark: SparkSession,
    log: str,
    root: str,
    table: str,
    now: _dt.datetime,
    loaded: list[LandedFile],
    rows: DataFrame | None,
    stopped: LoadStopped | None,
) -> None:
    """Append a run to the load log: a row per loaded file with its rows and the table's after the run, and
    one for the file that stopped the run, with the error. ``rows`` are those of the loaded files."""
    table_rows = spark.table(table).count() if table_exists(spark, table) else 0
    entries = [(table, now, f.name, "loaded", table_rows, None) for f in loaded]
    entries += [(table, now, stopped.file.name, "failed", table_rows, str(stopped))] if stopped else []
    runs = spark.createDataFrame(entries, "table_name string, started_dtc timestamp, file_name string, status string, table_rows bigint, error string")
    if rows is None:
        counted = runs.withColumn("file_rows", F.lit(0).cast("bigint"))
    else:
        counted = runs.join(rows.groupBy(F.col("__file").alias("file_name")).agg(F.count("*").alias("file_rows")), "file_name", "left")
    file_rows = F.when(F.col("status") == "loaded", F.coalesce("file_rows", F.lit(0))).alias("file_rows")
    entry = counted.select("table_name", "started_dtc", "file_name", "status", file_rows, "table_rows", "error")
    if table_exists(spark, log):
        append_rows(spark, log, entry)
    else:
        write_table(spark, log, entry, root)


def load_keyed(
    spark: SparkSession,
    folder: str,
    prefix: str,
    fmt: str,
    table: str,
    keys: list[str],
    order_within_file: list[Column],
    root: str,
    now: _dt.datetime,
    archive: bool = True,
    buckets: int | None = None,
    schema: T.StructType | None = None,
    log: str | None = None,
) -> DataFrame:
    """Load every matching landed file into a keyed bronze table (upsert, never delete).

    The table is created from the first run and widened for new columns; each
    key ends with the values of the last file that carried it, and its file
    name and load date name the file that last changed it. Files without
    columns are archived as done without loading.

    The table is stored in buckets of its keys (see :mod:`strata.sources.keyed`):
    a later load reads and rewrites only the buckets it touches, and shuffles
    only its own batch. A new table gets ``buckets`` or, by default, about one
    per 256 MB of the first batch.

    Raises :class:`LoadStopped` at a file that cannot be read, after the files
    before it were loaded and archived. ``log`` names a table that records
    every run, failed ones with their error.
    """
    listed = list_landed(spark, folder)
    files = matching_files(listed, prefix, fmt)
    if not files:
        return keyed_rows(spark, table)

    def read(some: list[LandedFile]) -> DataFrame:
        whole = len(some) == len(files)
        return read_landed(spark, some, fmt, folder if whole else None, listed if whole else None, prefix, schema)

    def load(some: list[LandedFile]) -> None:
        rows = read(some)
        if rows.columns != ["__file"]:
            merge_into_table(spark, rows, table, keys, order_within_file, root, now, buckets or buckets_for(sum(f.size for f in some)))

    loaded, stopped = load_up_to_failure(spark, files, read, load)
    if log:
        log_load(spark, log, root, table, now, loaded, read(loaded) if loaded else None, stopped)
    if archive:
        archive_loaded(spark, loaded, now.date())
    if stopped:
        raise stopped
    return keyed_rows(spark, table)


def load_snapshots(
    spark: SparkSession,
    folder: str,
    prefix: str,
    fmt: str,
    table: str,
    root: str,
    now: _dt.datetime,
    archive: bool = True,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Load every matching landed file into a snapshot table holding one copy of
    each file's rows.

    The table is partitioned by file name; a run writes its files' rows to a
    new folder and points exactly those partitions at it, so reloading a file
    replaces its rows while other files' partitions are untouched and nothing
    is deleted. Rows are rebalanced by file first, so each file's rows land in
    few compact parquet files per load, and a very large file is split over
    several tasks. Files without columns are archived as done without loading.
    Raises :class:`LoadStopped` as :func:`load_keyed` does.
    """
    listed = list_landed(spark, folder)
    files = matching_files(listed, prefix, fmt)
    if not files:
        return spark.table(table)

    def read(some: list[LandedFile]) -> DataFrame:
        whole = len(some) == len(files)
        return read_landed(spark, some, fmt, folder if whole else None, listed if whole else None, prefix, schema)

    def load(some: list[LandedFile]) -> None:
        # Rows of a file land together; adaptive execution splits a file holding
        # a large share of the batch over several tasks and merges small ones.
        batch = with_lineage(read(some), now).hint("rebalance", "raw_filename")
        if len([c for c in batch.columns if c not in LINEAGE_COLUMNS]) == 0:
            return
        if not table_exists(spark, table):
            write_table(spark, table, batch, root, partition_by=["raw_filename"])
            return
        spelled = {c.lower(): c for c in spark.table(table).columns}
        batch = batch.toDF(*[spelled.get(c.lower(), c) for c in batch.columns])
        add_columns(spark, table, new_columns(spark.table(table).schema, batch.schema))
        padded = sync_columns(batch, spark.table(table).schema, audit=())
        replace_partitions(spark, table, padded, root, "raw_filename", [f.name for f in some])

    loaded, stopped = load_up_to_failure(spark, files, read, load)
    if archive:
        archive_loaded(spark, loaded, now.date())
    if stopped:
        raise stopped
    return spark.table(table)


def read_with_lineage(spark: SparkSession, folder: str, fmt: str, now: _dt.datetime, prefix: str = "") -> DataFrame:
    """Rows of every matching landed file with the six lineage columns added."""
    listed = list_landed(spark, folder)
    files = matching_files(listed, prefix, fmt)
    return with_lineage(read_landed(spark, files, fmt, folder, listed, prefix), now)
