"""Property checks: column rules against plain-Python statements of the same
rules on generated inputs, and incremental extracts that add up to the whole."""

from __future__ import annotations

import datetime as _dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions import dates, names, values
from strata.operators.incremental import extract_incremental

NAME_CHARS = "20ab_-. xX19/"


def load_date(name: str) -> str:
    squeezed = name.replace(" ", "")
    if not re.search(r"[-._]", squeezed):
        return ""
    return next((t for t in re.split(r"[-._]", squeezed) if len(t) >= 7 and t.startswith("20")), "")


def camel_split(name: str) -> str:
    if any(c in name for c in " -_"):
        return name
    return "".join((" " + c) if i and "A" <= c <= "Z" else c for i, c in enumerate(name))


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.text(alphabet=NAME_CHARS, max_size=24), min_size=1, max_size=100))
def test_load_date_rule(spark, batch):
    df = spark.createDataFrame([(n,) for n in batch], "n string")
    got = [r[0] for r in df.select(dates.filename_load_date("n")).collect()]
    assert got == [load_date(n) for n in batch]


@SETTINGS
@given(st.lists(st.text(alphabet="aBcD_ -Xy/[](),;=+'.?\t", max_size=16), min_size=1, max_size=100))
def test_name_rules(spark, batch):
    df = spark.createDataFrame([(n,) for n in batch], "n string")
    rows = df.select(names.sanitize_label("n"), names.snake_case_label("n"), values.split_camel_words("n")).collect()
    assert [tuple(r) for r in rows] == [
        (names.sanitize_name(n), names.snake_case_name(n), camel_split(n)) for n in batch
    ]


@SETTINGS
@given(
    st.lists(st.one_of(st.none(), st.integers(0, 10_000)), min_size=1, max_size=80),
    st.integers(-10, 10_010),
)
def test_incremental_extracts_add_up(spark, minutes, mark_minute):
    base = _dt.datetime(2024, 1, 1)
    rows = [(i, None if m is None else base + _dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "k int, ts timestamp")
    mark = (base + _dt.timedelta(minutes=mark_minute)).strftime("%Y-%m-%d %H:%M:%S.%f")
    above = {r["k"] for r in extract_incremental(df, "ts", mark).collect()}
    rest = {r["k"] for r in df.where(F.col("ts") <= F.lit(mark).cast("timestamp")).collect()}
    dated = {i for i, m in enumerate(minutes) if m is not None}
    assert above | rest == dated and not above & rest
    assert above == {i for i, m in enumerate(minutes) if m is not None and m > mark_minute}


def blank_equal(a, b, blank):
    a = blank if a is None else a
    b = blank if b is None else b
    return a == b


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-2, 2)), st.one_of(st.none(), st.integers(-2, 2)),
                          st.one_of(st.none(), st.sampled_from(["", " ", "a"])),
                          st.one_of(st.none(), st.sampled_from(["", " ", "a"]))), min_size=1, max_size=60))
def test_blank_aware_comparison(spark, rows):
    from pyspark.sql import types as T

    from strata.operators.merge import values_equal

    df = spark.createDataFrame(rows, "i1 int, i2 int, s1 string, s2 string")
    got = df.select(
        values_equal(F.col("i1"), F.col("i2"), T.IntegerType()),
        values_equal(F.col("i1").cast("bigint"), F.col("i2").cast("bigint"), T.LongType()),
        values_equal(F.col("s1"), F.col("s2"), T.StringType()),
    ).collect()
    want = [(blank_equal(a, b, 0), a == b, blank_equal(c, d, "")) for a, b, c, d in rows]
    assert [tuple(r) for r in got] == want
