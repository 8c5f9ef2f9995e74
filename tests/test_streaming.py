"""Streams across a restart: no file is applied twice, late documents never win."""

from __future__ import annotations

import datetime as _dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import unique_name
from strata.streaming.landing_stream import start_landing_stream

SCHEMA = T.StructType([
    T.StructField("k", T.LongType()), T.StructField("v", T.StringType()), T.StructField("ts", T.TimestampType()),
])


def _land(spark, rows, folder, name, mtime):
    tmp = f"{folder}_tmp_{name}_{mtime}"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(tmp, part), os.path.join(folder, name))
    os.utime(os.path.join(folder, name), (mtime, mtime))


def _run(spark, folder, table, checkpoint, root):
    q = start_landing_stream(spark, folder, SCHEMA, table, ["k"], [F.col("ts").desc()], checkpoint, root,
                             files_per_batch=1, buckets=4)
    q.awaitTermination(300)
    q.stop()


def test_landing_stream_resumes_without_reloading(spark, tmp_path):
    folder = str(tmp_path / "raw" / "unprocessed")
    root, checkpoint, table = str(tmp_path / "tables"), str(tmp_path / "chk"), unique_name("stream_t")
    t = _dt.datetime(2024, 1, 1)
    first = [(1, "a", t), (2, "b", t), (None, "no key", t)]
    _land(spark, first, folder, "x_20240101.parquet", 1_700_000_000)
    _land(spark, [(1, "a", t), (2, "B", t)], folder, "x_20240102.parquet", 1_700_000_010)
    _run(spark, folder, table, checkpoint, root)
    assert sorted(os.listdir(folder)) == []
    # The first file arrives again together with a new one.
    _land(spark, first, folder, "x_20240101.parquet", 1_700_000_020)
    _land(spark, [(3, "c", t), (2, "B", t)], folder, "x_20240103.parquet", 1_700_000_030)
    _run(spark, folder, table, checkpoint, root)
    got = {r["k"]: (r["v"], r["raw_filename"], r["raw_changestatus"]) for r in spark.table(table).collect()}
    assert got == {
        1: ("a", "x_20240101.parquet", "I"),
        2: ("B", "x_20240102.parquet", "U"),
        3: ("c", "x_20240103.parquet", "I"),
    }
    archived = os.listdir(tmp_path / "raw" / "processed")
    assert archived
