"""Literal cases for the column rules, schema alignment and merges, the
semantic decisions behind them, and checks on the physical plans."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import dates, names, values
from strata.operators import merge as M
from strata.operators import schema as S
from strata.operators.incremental import current_high_water_mark, extract_incremental
from strata.operators.reshape import rate_per_group

NOW = _dt.datetime(2024, 7, 1, 6, 0, 0)


@pytest.fixture(scope="module")
def shared(spark):
    return spark.createDataFrame(
        [("col1row1", 34, 6), ("col1row2", 22, 1), ("col1row3", None, 12)], "a string, b bigint, c bigint"
    )


def test_row_sums(shared):
    rows = shared.select(values.row_sum(["b", "c"]).alias("s"), values.row_sum_ignore_nulls(["b", "c"]).alias("z")).collect()
    assert [r["s"] for r in rows] == [40, 23, None]
    assert [r["z"] for r in rows] == [40, 23, 12]


def test_sanitize_names():
    assert names.sanitize_name("abc/10") == "abc_10"
    assert names.sanitize_name("abc 10") == "abc_10"
    assert names.sanitize_name("stdy_pk") == "stdy_pk"
    assert names.sanitize_name("abc[],;{}()=+'.-?\t\n10") == "abc10"


def test_sanitize_label_matches_name_rule(spark):
    texts = ["abc/10", "How often (per week)?", "Né; déjà-vu", "tab\there"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(names.sanitize_label("t")).collect()]
    assert got == [names.sanitize_name(t) for t in texts]


def test_snake_case():
    assert names.snake_case_name("StdyPk") == "stdy_pk"
    assert names.snake_case_name("STDY_PK") == "stdy_pk"
    assert names.snake_case_name("HTTPServer") == "httpserver"
    assert names.snake_case_name("Speed/Accuracy") == "speed/accuracy"


def test_filename_load_date(spark):
    cases = {
        "ADAL _20-20190901": "20190901",
        "ADAL-20-2020_ 20190901_qs.sas7bdat": "20190901",
        "ADAL_20190901_20200101.csv": "20190901",
        "site notes 001234567.txt": "",
        "20240105": "",
        "x_20240105T120000.parquet": "20240105T120000",
    }
    df = spark.createDataFrame([(k,) for k in cases], "n string")
    got = {r["n"]: r["d"] for r in df.select("n", dates.filename_load_date("n").alias("d")).collect()}
    assert got == cases


def test_split_camel_words(spark):
    df = spark.createDataFrame([("PeriwinkleCushion",), ("ABC",), ("Already Split",), ("x_Y",)], "n string")
    got = [r[0] for r in df.select(values.split_camel_words("n")).collect()]
    assert got == ["Periwinkle Cushion", "A B C", "Already Split", "x_Y"]


def test_yes_no(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (2.0,), (None,)], "v double")
    assert [r[0] for r in df.select(values.yes_no("v")).collect()] == ["Yes", "No", None, None]


def test_parse_timestamp_any_reads_month_first_and_any_case(spark):
    df = spark.createDataFrame([("3/04/2021",), ("05-mar-2024",), ("2024-03-05T10:11:12",), ("",), ("31/12/2024",)], "t string")
    got = [r[0] for r in df.select(dates.parse_timestamp_any("t")).collect()]
    assert got[:3] == [_dt.datetime(2021, 3, 4), _dt.datetime(2024, 3, 5), _dt.datetime(2024, 3, 5, 10, 11, 12)]
    assert got[3:] == [None, None]


def test_mark_text_keeps_calendar_year_and_micros(spark):
    df = spark.createDataFrame([(_dt.datetime(2021, 12, 27, 10, 0, 0, 45000),)], "t timestamp")
    assert df.select(dates.format_mark("t")).first()[0] == "2021-12-27 10:00:00.045000"


def test_composite_key_separator_keeps_parts_apart(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3"), ("1", None)], "a string, b string")
    plain = [r[0] for r in df.select(values.composite_key(["a", "b"])).collect()]
    sep = [r[0] for r in df.select(values.composite_key(["a", "b"], "|")).collect()]
    assert plain == ["123", "123", None] and sep == ["1|23", "12|3", None]


def test_sync_columns(shared):
    table = T.StructType([T.StructField("b", T.LongType()), T.StructField("c", T.LongType()),
                          T.StructField("study_pk", T.StringType()), T.StructField("change_status", T.StringType())])
    out = S.sync_columns(shared, table)
    assert out.columns == ["b", "c", "study_pk"]
    assert out.where("study_pk IS NOT NULL").count() == 0
    assert dict(out.dtypes)["study_pk"] == "string"


def test_impose_schema_casts_shared_and_keeps_extras(spark, shared):
    table = T.StructType([T.StructField("A", T.StringType()), T.StructField("b", T.StringType()), T.StructField("c", T.StringType())])
    assert [t for _, t in S.impose_schema(shared, table).dtypes] == ["string", "string", "string"]
    text = spark.createDataFrame([("1.0", "x", "keep")], "n string, m string, extra string")
    typed = S.impose_schema(text, T.StructType([T.StructField("N", T.IntegerType()), T.StructField("m", T.IntegerType())]))
    assert typed.columns == ["n", "m", "extra"] and typed.first()[:2] == (1, None)


def test_evolve_schema_adds_one_column(spark):
    table = spark.createDataFrame([(1, "t")], "id int, test string")
    batch = spark.createDataFrame([(2, "u", "new")], "id int, test string, testing string")
    out = S.evolve_schema(table, batch)
    assert out.columns == ["id", "test", "testing"]
    assert sorted(out.collect()) == sorted([(1, "t", None), (2, "u", "new")])


def test_evolve_schema_keeps_table_types(spark):
    table = spark.createDataFrame([(1,)], "id int")
    batch = spark.createDataFrame([("2",)], "id string")
    assert S.evolve_schema(table, batch).dtypes == [("id", "int")]


def test_standardize_raw_drops_lineage_any_case(spark):
    df = spark.createDataFrame(
        [(1, "t", "pk", "I", _dt.datetime(2024, 1, 1), _dt.datetime(2024, 1, 1), "f", "x")],
        "ID int, TEST string, RAW_PK string, RAW_CHANGESTATUS string, RAW_INGESTIONDTC timestamp, "
        "RAW_FILELOADDATE timestamp, RAW_FILENAME string, ValueTemporal string",
    )
    assert S.standardize_raw(df).columns == ["id", "test", "raw_table_id"]
    assert S.standardize_raw(df, drop_temporal=False).columns == ["id", "test", "raw_table_id", "value_temporal"]


def test_cleaned_names_that_collide_raise(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `a_b` int")
    with pytest.raises(ValueError):
        S.sanitize_columns(df)


def test_upsert_into_empty_table_stamps_inserts(shared):
    out = M.upsert(shared, None, ["a"], NOW, insert_add={"new": F.lit(NOW).cast("timestamp")}, stamps=None)
    assert out.count() == 3 and out.columns == ["a", "b", "c", "new"]
    assert out.where("new IS NULL").count() == 0


def test_blank_aware_comparison(spark):
    df = spark.createDataFrame([(None, 0, None, 0, None, "")], "i int, i0 int, l bigint, l0 bigint, s string, s0 string")
    row = df.select(
        M.values_equal(F.col("i"), F.col("i0"), T.IntegerType()).alias("int_blank"),
        M.values_equal(F.col("l"), F.col("l0"), T.LongType()).alias("bigint_blank"),
        M.values_equal(F.col("s"), F.col("s0"), T.StringType()).alias("string_blank"),
        M.values_equal(F.col("i"), F.col("i0"), T.IntegerType(), blank_aware=False).alias("strict"),
    ).first()
    assert row.asDict() == {"int_blank": True, "bigint_blank": False, "string_blank": True, "strict": False}


def test_upsert_classes_and_keeps_ignored_columns(spark):
    target = spark.createDataFrame([(1, "a", "g1"), (2, "b", "g2"), (3, "c", "g3")], "k int, v string, guid string")
    target = M.upsert(target, None, ["k"], NOW)
    source = spark.createDataFrame([(1, "a", "n1"), (2, "B", "n2"), (4, "d", "n4"), (None, "z", "nz")], "k int, v string, guid string")
    out = {r["k"]: r for r in M.upsert(source, target, ["k"], NOW + _dt.timedelta(hours=1), ignore=("guid",)).collect()}
    assert set(out) == {1, 2, 3, 4}
    assert (out[1]["change_status"], out[1]["guid"], out[1]["update_dtc"]) == ("I", "g1", None)
    assert (out[2]["change_status"], out[2]["v"], out[2]["guid"]) == ("U", "B", "g2")
    assert (out[4]["change_status"], out[4]["guid"]) == ("I", "n4")
    assert out[2]["ingestion_dtc"] == NOW and out[2]["update_dtc"] == NOW + _dt.timedelta(hours=1)


def test_mirror_updates_and_deletes(spark):
    target = spark.createDataFrame([(1, "1x", "p1"), (2, "2", "p2"), (3, "3", "p3")], "ID int, TEST string, RAW_PK string")
    first = M.mirror_bronze(target, None, NOW)
    source = spark.createDataFrame([(1, "1x", "q1", "f"), (2, "2x", "q2", "f")], "ID int, TEST string, RAW_PK string, RAW_FILENAME string")
    out = {r["id"]: r for r in M.mirror_bronze(source, first, NOW + _dt.timedelta(hours=1)).collect()}
    assert set(out) == {1, 2}
    assert out[2]["test"] == "2x" and out[2]["change_status"] == "U" and out[1]["change_status"] == "I"


def test_mirror_keeps_columns_of_absent_products(spark):
    """A column that only one product has survives runs without it, and a new column does not break them."""
    recall = spark.createDataFrame([(1, "r", 5)], "id long, name string, only_recall long")
    mind = spark.createDataFrame([(1, "m", 7)], "id long, name string, only_mind long")
    first = M.mirror_multi_source({"recallpro_outcomes": recall}, None, NOW)
    second = M.mirror_multi_source({"mindscan_outcomes": mind}, first, NOW + _dt.timedelta(hours=1))
    found = {r.healthcare_product_name: (r.only_recall, r.only_mind) for r in second.collect()}
    assert found == {"recallpro": (5, None), "mindscan": (None, 7)}


def test_mirror_multi_source_needs_a_source():
    with pytest.raises(ValueError):
        M.mirror_multi_source({"mindscan_outcomes": None}, None, NOW)


def test_upsert_versions_replays_files_in_order(spark):
    batch = spark.createDataFrame(
        [(1, "a", "f1", "20240101", "p1"), (1, "b", "f2", "20240102", "p2"), (1, "b", "f3", "20240103", "p3"),
         (2, "x", "f2", "20240102", "p4"), (2, "x", "f3", "20240103", "p5")],
        "k int, v string, raw_filename string, raw_fileloaddate string, raw_pk string",
    )
    out = {r["k"]: r for r in M.upsert_versions(batch, None, ["k"], ["raw_fileloaddate", "raw_filename"], NOW).collect()}
    assert (out[1]["v"], out[1]["raw_filename"], out[1]["raw_changestatus"], out[1]["raw_pk"]) == ("b", "f2", "U", "p1")
    assert (out[2]["raw_filename"], out[2]["raw_changestatus"], out[2]["raw_updatedtc"]) == ("f2", "I", None)
    # Replaying a file already applied changes nothing.
    table = M.upsert_versions(batch, None, ["k"], ["raw_fileloaddate", "raw_filename"], NOW)
    again = M.upsert_versions(batch.where("raw_filename = 'f3'"), table, ["k"], ["raw_fileloaddate", "raw_filename"], NOW)
    assert sorted(map(tuple, again.drop("raw_ingestiondtc", "raw_updatedtc").collect())) == sorted(
        map(tuple, table.drop("raw_ingestiondtc", "raw_updatedtc").collect()))


def test_replace_file_rows_is_idempotent(spark):
    target = spark.createDataFrame([("f1", 1, "x"), ("f2", 2, "y")], "raw_filename string, v int, extra string")
    batch = spark.createDataFrame([("f2", 3)], "raw_filename string, v int")
    once = M.replace_file_rows(target, batch)
    twice = M.replace_file_rows(once, batch)
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted([("f1", 1, "x"), ("f2", 3, None)])


def test_delete_missing_drops_null_keys(spark):
    target = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    source = spark.createDataFrame([(1,), (None,)], "k int")
    assert [r[0] for r in M.delete_missing(target, source, ["k"]).collect()] == [1]


def test_rate_per_group(spark):
    t0 = _dt.datetime(2024, 1, 1)
    runs = [(1, 0, 100, 10.0), (1, 100, 300, 20.0), (1, 300, 800, 50.0), (2, 0, 10, None), (2, 0, None, 5.0), (3, 10, 10, 1.0)]
    df = spark.createDataFrame(
        [(p, t0 + _dt.timedelta(seconds=s), None if e is None else t0 + _dt.timedelta(seconds=e), q) for p, s, e, q in runs],
        "pump_id bigint, start_time timestamp, end_time timestamp, litres_pumped double",
    )
    got = {r["pump_id"]: r for r in rate_per_group(df).collect()}
    assert (got[1]["total_seconds"], got[1]["total_litres"], got[1]["litres_per_second"]) == (800.0, 80.0, 0.1)
    assert got[2]["litres_per_second"] == 0.5 and got[3]["litres_per_second"] is None


def test_current_mark_compares_in_type(spark):
    log = spark.createDataFrame(
        [(1, "s", "EntryNo", "o", "f", "9", NOW), (2, "s", "EntryNo", "o", "f", "10", NOW),
         (3, "s", "ModifiedDate", "d", "f", "2024-01-01 00:00:00.5", NOW), (4, "s", "ModifiedDate", "d", "f", "bad", NOW),
         (5, "s", "EntryNo", "e", "f", "x", NOW)],
        "log_pk bigint, source_system string, incremental_column string, object_name string, file_name string, "
        "incremental_value string, ingestion_dtc timestamp",
    )
    got = {r["object_name"]: r["incremental_value"] for r in current_high_water_mark(log).collect()}
    assert got == {"o": "10", "d": "2024-01-01 00:00:00.5", "e": ""}


def test_incremental_filter_is_strict_and_pushed_down(spark, tmp_path):
    path = str(tmp_path / "src")
    spark.createDataFrame(
        [(1, _dt.datetime(2024, 1, 1)), (2, _dt.datetime(2024, 1, 2)), (3, None)], "k int, ts timestamp"
    ).write.parquet(path)
    df = spark.read.parquet(path)
    out = extract_incremental(df, "ts", "2024-01-01 00:00:00.000000")
    assert [r["k"] for r in out.collect()] == [2]
    assert extract_incremental(df, "ts", "").count() == 3
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(ts" in plan


def test_column_rules_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("a b.csv", "x", "2024-01-01")], "n string, q string, d string")
    out = df.select(
        dates.filename_load_date("n"), names.sanitize_label("q"), names.snake_case_label("q"),
        values.split_camel_words("q"), dates.parse_timestamp_any("d"), values.yes_no("q"),
    )
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_upsert_needs_an_order_for_repeated_keys(spark):
    source = spark.createDataFrame([(1, "a", 1), (1, "b", 2)], "k int, v string, seq int")
    with pytest.raises(ValueError):
        M.upsert(source, None, ["k"], NOW)
    out = M.upsert(source, None, ["k"], NOW, order_by=[F.col("seq").desc()]).collect()
    assert [(r["k"], r["v"]) for r in out] == [(1, "b")]


def test_register_table_recovers_a_bucketed_version(spark, tmp_path):
    from strata.session import unique_name
    from strata.sources.catalog import register_table, table_location, write_table

    name = unique_name("reg_t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_table(spark, name, df, str(tmp_path), bucket_by=(4, ["k"]))
    location = table_location(spark, name)
    other = unique_name("reg_again")
    register_table(spark, other, location, bucket_by=(4, ["k"]))
    assert sorted(spark.table(other).collect()) == [(1, "a"), (2, "b")]
    plan = spark.table(other).groupBy("k").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_bucket_counts_follow_the_data():
    from strata.sources.catalog import buckets_for

    assert buckets_for(0) == 16
    assert buckets_for(10 << 30) == 64
    assert buckets_for(100 << 40) == 1 << 16


def test_keyed_merge_shuffles_only_the_batch(spark, tmp_path):
    from strata.plans.bronze import merge_keyed_batch
    from strata.session import unique_name
    from strata.sources.catalog import write_table

    table = unique_name("bucket_merge")
    first = spark.createDataFrame([(i, f"v{i}", "f_20240101.parquet") for i in range(50)], "k bigint, v string, __file string")
    order = [F.col("v").desc()]
    write_table(spark, table, merge_keyed_batch(spark, first, table, ["k"], order, NOW, partitions=8),
                str(tmp_path), bucket_by=(8, ["k"]))
    second = spark.createDataFrame([(i, f"w{i}", "f_20240102.parquet") for i in range(40, 60)], "k bigint, v string, __file string")
    merged = merge_keyed_batch(spark, second, table, ["k"], order, NOW, partitions=8)
    plan = merged._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    exchanges = [line for line in plan.splitlines() if line.strip().startswith("(") and ") Exchange" in line]
    assert len(exchanges) == 1, exchanges
    assert "Bucketed: true" in plan
    got = {r["k"]: (r["v"], r["raw_changestatus"]) for r in merged.collect()}
    assert got[10] == ("v10", "I") and got[45] == ("w45", "U") and got[55] == ("w55", "I")


def test_add_columns_skips_existing(spark, tmp_path):
    from strata.session import unique_name
    from strata.sources.catalog import add_columns, write_table

    name = unique_name("widen")
    write_table(spark, name, spark.createDataFrame([(1, "t")], "id int, test string"), str(tmp_path))
    add_columns(spark, name, [T.StructField("testing", T.StringType()), T.StructField("TEST", T.StringType())])
    add_columns(spark, name, [T.StructField("testing", T.StringType())])
    assert spark.table(name).columns == ["id", "test", "testing"]
    assert spark.table(name).collect() == [(1, "t", None)]


def test_upsert_recomputes_generated_columns(spark):
    target = M.upsert(spark.createDataFrame([(1, "a")], "k int, v string"), None, ["k"], NOW,
                      generated={"v_len": F.length("v")})
    source = spark.createDataFrame([(1, "abc", 99), (2, "de", 99)], "k int, v string, v_len int")
    out = {r["k"]: r for r in M.upsert(source, target, ["k"], NOW, generated={"v_len": F.length("v")}).collect()}
    assert (out[1]["v"], out[1]["v_len"], out[1]["change_status"]) == ("abc", 3, "U")
    assert (out[2]["v_len"], out[2]["change_status"]) == (2, "I")


def test_work_folders_live_under_the_shared_folder(spark):
    from strata.session import run_dir, shared_dir

    base = shared_dir(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(base.rstrip("/") + "/job/") and b.startswith(base.rstrip("/") + "/job/")
