"""Loading a file again, or an odd one, never loses or revives values."""

from __future__ import annotations

import datetime as dt
import io
import json

from pyspark.sql import functions as F

from strata.functions.dates import parse_iso_instant
from strata.operators.layout import cluster_table, zorder_key
from strata.plans.bronze import load_keyed, load_snapshots
from strata.session import unique_name
from strata.sources.catalog import write_table
from strata.sources.readers import _through_first_line, first_line

NOW = dt.datetime(2024, 3, 1)


def _land(spark, folder, name, rows, schema):
    import pyarrow as pa
    import pyarrow.parquet as pq

    folder.mkdir(parents=True, exist_ok=True)
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = {"int": pa.int32(), "string": pa.string()}
    columns = [pa.array([r[i] for r in rows], kinds[c.split()[1]]) for i, c in enumerate(schema.split(", "))]
    pq.write_table(pa.table(dict(zip(names, columns))), folder / name)


def test_earlier_file_loaded_again_changes_nothing(spark, tmp_path):
    landing, table = tmp_path / "raw" / "unprocessed", unique_name("keyed")
    first, second = ("o_20240101T000000.parquet", [(1, "old"), (2, "same")]), ("o_20240102T000000.parquet", [(1, "new")])
    state = []
    for name, rows in (first, second, first, second):
        _land(spark, landing, name, rows, "id int, v string")
        out = load_keyed(spark, str(landing), "o", "parquet", table, ["id"], [F.col("v")], str(tmp_path / "t"), NOW)
        state.append({tuple(r) for r in out.select("id", "v", "raw_filename", "raw_changestatus").collect()})
    assert {r[:2] for r in state[1]} == {(1, "new"), (2, "same")}
    assert state[1] == state[2] == state[3]


def test_snapshot_reload_of_an_emptied_file_and_other_letter_case(spark, tmp_path):
    landing, table = tmp_path / "raw" / "unprocessed", unique_name("snaps")
    for name, rows, schema in (
        ("f_20240101.parquet", [(1, "a")], "id int, OrderID string"),
        ("f_20240102.parquet", [(2, "b")], "id int, orderid string"),
        ("f_20240101.parquet", [], "id int, OrderID string"),
    ):
        _land(spark, landing, name, rows, schema)
        out = load_snapshots(spark, str(landing), "f", "parquet", table, str(tmp_path / "t"), NOW)
    assert [tuple(r) for r in out.select("id", "OrderID").collect()] == [(2, "b")]


def test_long_header_is_read_whole():
    header = ",".join(f'"col\n{i}"' for i in range(20_000))
    assert first_line(_through_first_line(io.BytesIO((header + "\n1,2\n").encode()))) == header
    assert first_line(_through_first_line(io.BytesIO(b"a,b"))) == "a,b"


def test_any_number_of_fraction_digits(spark):
    times = spark.createDataFrame([("2024-01-01T00:00:00.1234567Z",), ("2024-01-01 00:00:00.5",)], "t string")
    assert [r[0].microsecond for r in times.select(parse_iso_instant("t")).collect()] == [123456, 500000]


def test_clustering_tells_dates_apart_and_splits_one_value(spark, tmp_path):
    days = spark.createDataFrame([(f"202401{d:02d}", d) for d in range(1, 29)], "day string, n int")
    assert zorder_key(days, ["day", "n"]).select("__z").distinct().count() == 28
    table = unique_name("hot")
    write_table(spark, table, spark.range(20_000).select(F.lit("20240101").alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("v")), str(tmp_path))
    out = cluster_table(spark, table, ["day"], str(tmp_path), target_bytes=200_000)
    assert len(out.inputFiles()) > 3 and out.count() == 20_000


def test_inferred_json_gets_clean_names_and_empty_files_are_archived(spark, tmp_path):
    """One made-up file with a cut-off line, then one without any column."""
    landing = tmp_path / "landing" / "unprocessed"
    landing.mkdir(parents=True)

    def load():
        return load_keyed(
            spark, str(landing), "notes", "json", "inferred_notes", ["Note_ID"], [F.col("Note_ID")], str(tmp_path / "tables"),
            dt.datetime(2024, 1, 1),
        )

    (landing / "notes_20240101.json").write_text('{"Note ID": 1, "a": "x"}\n{"Note ID": 2, "a"\n')
    assert [(r.Note_ID, r.a) for r in load().collect()] == [(1, "x")]
    (landing / "notes_20240102.json").write_text("{}\n")
    assert load().count() == 1
    assert not list(landing.glob("*.json"))
