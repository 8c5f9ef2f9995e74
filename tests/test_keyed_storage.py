"""Merges rewrite only the buckets they touch, reloads change nothing, and unreadable files stop a load in place."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from strata.operators.layout import cluster_table
from strata.plans.bronze import LoadStopped, load_keyed, load_snapshots, stamp_landed_names
from strata.plans.transform import mirror_into, upsert_into
from strata.session import unique_name
from strata.sources.catalog import write_table
from tests.test_reloads import _land

NOW = dt.datetime(2024, 3, 1)


def _files(spark, table):
    return set(spark.table(table).inputFiles())


def _load(spark, tmp_path, table, **how):
    return load_keyed(spark, str(tmp_path / "raw" / "unprocessed"), "o", "parquet", table, ["id"], [F.col("v")], str(tmp_path / "t"), NOW, **how)


def test_reloading_any_files_changes_nothing(spark, tmp_path):
    files = {
        "o_20240101T000000.parquet": [(1, "a"), (2, "x"), (3, "p")],
        "o_20240102T000000.parquet": [(1, "b"), (3, "q")],
        "o_20240103T000000.parquet": [(1, "b"), (2, "x"), (3, "p")],
    }
    table = unique_name("reloads")

    def load(names):
        for name in names:
            _land(spark, tmp_path / "raw" / "unprocessed", name, files[name], "id int, v string")
        return sorted(map(tuple, _load(spark, tmp_path, table).collect()))

    first = load(files)
    assert [r[:2] + (r[3][:10], r[-1]) for r in first] == [(1, "b", "o_20240102", "U"), (2, "x", "o_20240101", "I"), (3, "p", "o_20240103", "U")]
    for n in (1, 2, 3):
        for names in combinations(files, n):
            assert load(names) == first, names


def test_merges_leave_other_buckets_in_place(spark, tmp_path):
    rows = spark.range(200).select("id", F.lit("a").alias("v"))
    table, root = unique_name("buckets"), str(tmp_path)
    upsert_into(spark, rows, table, root, NOW, ["id"], buckets=8)
    before = _files(spark, table)
    out = upsert_into(spark, spark.createDataFrame([(7, "b")], "id long, v string"), table, root, NOW, ["id"])
    assert len(before - _files(spark, table)) == 1 and out.count() == 200
    assert [r["v"] for r in out.where("change_status = 'U'").collect()] == ["b"]
    # A new column widens the table; rows of other buckets read NULL in it.
    wide = upsert_into(spark, spark.createDataFrame([(7, "b", 1), (900, "c", 2)], "id long, v string, w int"), table, root, NOW, ["id"])
    assert wide.count() == 201 and wide.where("w is not null").count() == 1 + wide.where("id = 7 and w = 1").count()


def test_mirror_rewrites_only_changed_buckets(spark, tmp_path):
    rows = spark.range(200).select("id", F.lit("a").alias("v"))
    table, root = unique_name("mirrored"), str(tmp_path)
    mirror_into(spark, rows, table, root, NOW, buckets=8)
    before = _files(spark, table)
    later = NOW + dt.timedelta(hours=1)
    assert mirror_into(spark, rows, table, root, later).count() == 200 and _files(spark, table) == before
    out = mirror_into(spark, rows.where("id <> 11"), table, root, later + dt.timedelta(hours=1))
    assert out.count() == 199 and len(before - _files(spark, table)) == 1


def test_a_bucket_can_lose_all_rows(spark, tmp_path):
    rows = spark.createDataFrame([(i, "a") for i in range(6)], "id long, v string")
    table = unique_name("emptied")
    mirror_into(spark, rows, table, str(tmp_path), NOW, buckets=64)
    out = mirror_into(spark, rows.where("id = 2"), table, str(tmp_path), NOW + dt.timedelta(hours=1))
    assert [tuple(r)[:2] for r in out.collect()] == [(2, "a")]
    again = mirror_into(spark, rows, table, str(tmp_path), NOW + dt.timedelta(hours=2))
    assert again.count() == 6 and again.where("change_status = 'I'").count() == 6


def test_unreadable_file_stops_the_load_there(spark, tmp_path):
    landing, table, log = tmp_path / "raw" / "unprocessed", unique_name("stopped"), unique_name("log")
    for day in (1, 2, 3, 4):
        _land(spark, landing, f"o_2024010{day}.parquet", [(day, "v"), (9, str(day))], "id int, v string")
    broken = landing / "o_20240103.parquet"
    intact = broken.read_bytes()
    broken.write_bytes(intact[:20])  # cut off on purpose
    for _ in range(2):  # nothing before the broken file is left for the second try
        with pytest.raises(LoadStopped, match="o_20240103.parquet"):
            _load(spark, tmp_path, table, log=log)
        assert sorted(f.name for f in landing.glob("*.parquet")) == ["o_20240103.parquet", "o_20240104.parquet"]
        assert dict(spark.table(table).select("id", "v").collect()) == {1: "v", 2: "v", 9: "2"}
    broken.write_bytes(intact)
    assert dict(_load(spark, tmp_path, table, log=log).select("id", "v").collect()) == {1: "v", 2: "v", 3: "v", 4: "v", 9: "4"}
    assert not list(landing.glob("*.parquet"))
    entries = [(r.file_name[9:10], r.status, r.file_rows, r.table_rows, bool(r.error)) for r in spark.table(log).orderBy("file_name", "status").collect()]
    failed = ("3", "failed", None, 3, True)
    assert [e if e[1] == "failed" else e for e in entries].count(failed) == 2
    assert {e for e in entries if e[1] == "loaded"} == {("1", "loaded", 2, 3, False), ("2", "loaded", 2, 3, False), ("3", "loaded", 2, 5, False), ("4", "loaded", 2, 5, False)}


def test_snapshot_load_stops_at_an_unreadable_file(spark, tmp_path):
    landing, table = tmp_path / "raw" / "unprocessed", unique_name("stopped")
    for day in (1, 2):
        _land(spark, landing, f"o_2024010{day}.parquet", [(day, "v")], "id int, v string")
    (landing / "o_20240102.parquet").write_bytes(b"PAR1 cut off")
    with pytest.raises(LoadStopped):
        load_snapshots(spark, str(landing), "o", "parquet", table, str(tmp_path / "t"), NOW)
    assert [r["id"] for r in spark.table(table).collect()] == [1]


def test_undated_names_are_stamped_once(spark, tmp_path):
    (tmp_path / "status report.json").write_text("{}")
    (tmp_path / "status_20240105.json").write_text("{}")
    stamp = lambda: stamp_landed_names(spark, str(tmp_path), "status", "json", NOW.date())
    assert stamp() == ["status report_20240301.json"] and stamp() == []
    (tmp_path / "status report.json").write_text("{}")
    with pytest.raises(FileExistsError):
        stamp()
    assert (tmp_path / "status report.json").exists()


def test_a_column_with_few_values_is_clustered_too(spark, tmp_path):
    rows = spark.range(40_000).select((F.col("id") % 1000).alias("day"), (F.xxhash64("id") % 4).alias("site"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    table = unique_name("few")
    write_table(spark, table, rows.repartition(4), str(tmp_path))
    out = cluster_table(spark, table, ["day", "site"], str(tmp_path), target_bytes=200_000)
    spans = out.groupBy(F.input_file_name()).agg(F.count_distinct("site").alias("sites"), (F.max("day") - F.min("day")).alias("days")).collect()
    assert len(spans) >= 8
    assert sum(s["sites"] for s in spans) / len(spans) < 5 and sum(s["days"] for s in spans) / len(spans) < 700
