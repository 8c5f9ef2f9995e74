"""Readers on small files written by the tests (all rows are made up for the tests)."""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import types as T

from strata.sources import readers
from strata.sources.archives import expand_archives, member_name
from strata.sources.workbooks import iter_sheet_rows, read_xlsx


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_detect_delimiter_ignores_quoted_delimiters(spark, tmp_path):
    folder = str(tmp_path / "land")
    write(f"{folder}/a.csv", 'x,"y;z",w\n1,2,3\n')
    write(f"{folder}/b.txt", '"p,q";r;s\n1;2;3\n')
    write(f"{folder}/c.txt", "only\n1\n")
    write(f"{folder}/d.txt", "k\tl\n1\t2\n")
    got = {
        os.path.basename(r["file_path"]): (r["delimiter"], r["column_count"])
        for r in readers.detect_delimiter(readers.header_lines(spark, [folder])).collect()
    }
    assert got == {"a.csv": (",", 3), "b.txt": (";", 3), "c.txt": ("\t", 1), "d.txt": ("\t", 2)}


def test_read_delimited_keeps_values_and_numbers_repeated_headers(spark, tmp_path):
    folder = str(tmp_path / "csv")
    write(f"{folder}/r.csv", 'Site/Number,Form Status,Note (x),Form Status\n101,"Done, late", padded ,DONE\n102,,"two\nlines",\n')
    df = readers.read_delimited(spark, [folder])
    assert df.columns == ["SITE_NUMBER", "FORM_STATUS1", "NOTE_X", "FORM_STATUS3"]
    rows = sorted(df.collect())
    assert rows[0] == ("101", "Done, late", " padded ", "DONE")
    assert rows[1] == ("102", None, "two\nlines", None)


def test_read_delimited_grouped_unites_different_headers(spark, tmp_path):
    folder = str(tmp_path / "mixed")
    write(f"{folder}/a.csv", "A,B\n1,2\n")
    write(f"{folder}/b.csv", "B;C\n3;4\n")
    df = readers.read_delimited_grouped(spark, [folder])
    assert sorted(df.columns) == ["A", "B", "C"]
    got = sorted((tuple(r[c] for c in ["A", "B", "C"]) for r in df.collect()), key=str)
    assert got == sorted([("1", "2", None), (None, "3", "4")], key=str)


def test_read_json_drops_invalid_lines(spark, tmp_path):
    folder = str(tmp_path / "json")
    write(f"{folder}/e.json", '{"id": "1", "n": 2}\n{"id": "2", "N": 3}\n{"id": "3", "n":\n{"id": "1", "n": 2}\n')
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.LongType())])
    rows = sorted(readers.read_json(spark, [folder], schema).collect())
    assert rows == [("1", 2), ("1", 2), ("2", None)]


def test_read_parquet_unites_schemas_and_cleans_names(spark, tmp_path):
    base = str(tmp_path / "pq")
    spark.createDataFrame([(1,)], "k int").write.parquet(f"{base}/a.parquet")
    spark.createDataFrame([(2, "n/a")], "k int, `Comment Text` string").write.parquet(f"{base}/b.parquet")
    df = readers.read_parquet(spark, [f"{base}/a.parquet", f"{base}/b.parquet"], with_file_name=True)
    assert df.columns == ["k", "Comment_Text", "file_name"]
    assert sorted((r["k"], r["Comment_Text"]) for r in df.collect()) == [(1, None), (2, "n/a")]


def _workbook(rows: list[list]) -> bytes:
    sheet = ['<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>']
    for r, values in enumerate(rows, start=1):
        cells = "".join(
            f'<c r="{chr(65 + c)}{r}" t="s"><v>{v}</v></c>' if isinstance(v, int)
            else (f'<c r="{chr(65 + c)}{r}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>' if v is not None else "")
            for c, v in enumerate(values)
        )
        sheet.append(f'<row r="{r}">{cells}</row>')
    sheet.append("</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", '<?xml version="1.0"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                   '<sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId7" Target="worksheets/data.xml" Type="x"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", '<?xml version="1.0"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   '<si><t>shared</t></si><si><r><t>ri</t></r><r><t>ch</t></r></si></sst>')
        z.writestr("xl/worksheets/data.xml", "".join(sheet))
    return buf.getvalue()


def test_workbook_cells(tmp_path, spark):
    content = _workbook([["Site/Number", "Form Status", "Note"], ["101", 0, None], [" pad ", 1, ""]])
    assert list(iter_sheet_rows(content)) == [["Site/Number", "Form Status", "Note"], ["101", "shared"], [" pad ", "rich", ""]]
    folder = tmp_path / "xlsx"
    folder.mkdir()
    (folder / "Report 1.xlsx").write_bytes(content)
    df = read_xlsx(spark, str(folder))
    assert df.columns == ["file_name", "SITE_NUMBER", "FORM_STATUS", "NOTE"]
    assert sorted(map(tuple, df.collect()), key=str) == [("Report 1.xlsx", " pad ", "rich", ""), ("Report 1.xlsx", "101", "shared", None)]


def test_archive_member_names():
    assert member_name("bundle.zip", "dir/a.csv", "member") == "a.csv"
    assert member_name("bundle.zip", "dir/a.csv", "zip.ext") == "bundle.csv"
    assert member_name("bundle.zip", "a.csv", "zip_member") == "bundle_a.csv"
    assert len(member_name("b.zip", "x" * 300 + ".csv", "zip_member")) == 256


def test_expand_archives_filters_by_extension(spark, tmp_path):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("a.CSV", b"1,2\n")
        z.writestr("notes.txt", b"made-up notes\n")
        z.writestr("sub/", b"")
    (tmp_path / "z").mkdir()
    (tmp_path / "z" / "bundle_1.zip").write_bytes(buf.getvalue())
    kept = expand_archives(spark, str(tmp_path / "z"), keep_extension=".csv", rule="zip_member").collect()
    assert [(r["archive"], r["name"], bytes(r["content"])) for r in kept] == [("bundle_1.zip", "bundle_1_a.CSV", b"1,2\n")]
    assert expand_archives(spark, str(tmp_path / "z")).count() == 2


def test_list_files_reads_no_content(spark, tmp_path):
    from strata.sources.files import list_files

    write(str(tmp_path / "l" / "a b.txt"), "x")
    write(str(tmp_path / "l" / "sub" / "c.csv"), "yy")
    got = {r["base_name"]: r["size"] for r in list_files(spark, str(tmp_path / "l")).collect()}
    assert got == {"a b.txt": 1, "c.csv": 2}


def test_snake_and_clean_column_names(spark):
    from strata.operators.schema import sanitize_columns, snake_case_columns

    df = spark.createDataFrame([(1, 2)], "`StdyPk` int, `Site/Number (x)` int")
    assert snake_case_columns(df).columns == ["stdy_pk", "site/number (x)"]
    assert sanitize_columns(df, upper=True).columns == ["STDYPK", "SITE_NUMBER_X"]


def test_snapshot_load_of_mixed_text_files(spark, tmp_path):
    import datetime as dt

    from strata.plans.bronze import load_snapshots
    from strata.session import unique_name

    folder = str(tmp_path / "raw" / "unprocessed")
    write(f"{folder}/visits_20240101.csv", "Site,Visit\n1,V1\n2,V2\n")
    write(f"{folder}/visits_20240102.csv", "Visit;Site;Extra Note\nV3;3;late\n")
    table = unique_name("snap")
    out = load_snapshots(spark, folder, "visits", "csv", table, str(tmp_path / "t"), dt.datetime(2024, 1, 3))
    got = sorted((r["SITE"], r["VISIT"], r["EXTRA_NOTE"], r["raw_filename"], r["raw_fileloaddate"]) for r in out.collect())
    assert got == [("1", "V1", None, "visits_20240101.csv", "20240101"), ("2", "V2", None, "visits_20240101.csv", "20240101"),
                   ("3", "V3", "late", "visits_20240102.csv", "20240102")]
    assert os.listdir(tmp_path / "raw" / "processed" / "2024" / "01" / "03")


def test_keyed_load_selects_files_by_prefix_in_any_case(spark, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from strata.plans.bronze import load_keyed, name_glob
    from strata.session import unique_name

    assert name_glob("ab 1", "csv") == "[aA][bB] 1*.[cC][sS][vV]"
    folder = tmp_path / "raw" / "unprocessed"
    spark.createDataFrame([(1, "a")], "k int, v string").coalesce(1).write.parquet(str(tmp_path / "s1"))
    spark.createDataFrame([(2, "b")], "k int, v string").coalesce(1).write.parquet(str(tmp_path / "s2"))
    folder.mkdir(parents=True)
    for src, name in [("s1", "Orders_20240101.PARQUET"), ("s2", "other_20240101.parquet")]:
        part = [f for f in os.listdir(tmp_path / src) if f.startswith("part-")][0]
        os.replace(tmp_path / src / part, folder / name)
    table = unique_name("prefix_t")
    out = load_keyed(spark, str(folder), "orders", "parquet", table, ["k"], [F.col("v").desc()],
                     str(tmp_path / "t"), dt.datetime(2024, 1, 2))
    assert [(r["k"], r["raw_filename"]) for r in out.collect()] == [(1, "Orders_20240101.PARQUET")]
    assert sorted(os.listdir(folder)) == ["other_20240101.parquet"]


def test_keyed_load_of_json_events_with_a_schema(spark, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from strata.plans.bronze import load_keyed
    from strata.session import unique_name

    folder = str(tmp_path / "raw" / "unprocessed")
    # Made-up event lines for the test; the third line is cut off on purpose.
    write(f"{folder}/events_20240101.json", '{"id": "a", "n": 1}\n{"id": "b", "n": 2}\n{"id": "c", "n"\n')
    write(f"{folder}/events_20240102.json", '{"id": "a", "n": 5}\n')
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.LongType())])
    out = load_keyed(spark, folder, "events", "json", unique_name("ev"), ["id"], [F.col("n").desc()],
                     str(tmp_path / "t"), dt.datetime(2024, 1, 3), schema=schema)
    got = {r["id"]: (r["n"], r["raw_filename"], r["raw_changestatus"]) for r in out.collect()}
    assert got == {"a": (5, "events_20240102.json", "U"), "b": (2, "events_20240101.json", "I")}


def test_keyed_load_widens_a_bucketed_table(spark, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from strata.plans.bronze import load_keyed
    from strata.session import unique_name
    from strata.sources.catalog import table_buckets

    folder = tmp_path / "raw" / "unprocessed"
    folder.mkdir(parents=True)

    def land(rows, schema, name):
        src = tmp_path / f"s_{name}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(src))
        part = [f for f in os.listdir(src) if f.startswith("part-")][0]
        os.replace(src / part, folder / name)

    table = unique_name("widen_keyed")
    land([(1, "a"), (2, "b")], "k bigint, v string", "t_20240101.parquet")
    load_keyed(spark, str(folder), "t", "parquet", table, ["k"], [F.col("v").desc()], str(tmp_path / "t"),
               dt.datetime(2024, 1, 1), buckets=4)
    land([(2, "b", "new"), (3, "c", None)], "k bigint, v string, note string", "t_20240102.parquet")
    out = load_keyed(spark, str(folder), "t", "parquet", table, ["k"], [F.col("v").desc()], str(tmp_path / "t"),
                     dt.datetime(2024, 1, 2))
    # New columns follow the table's own columns, lineage included.
    assert out.columns[:3] == ["k", "v", "raw_pk"] and out.columns[-1] == "note"
    assert table_buckets(spark, table) == 4
    got = {r["k"]: (r["v"], r["note"], r["raw_changestatus"], r["raw_filename"]) for r in out.collect()}
    assert got == {1: ("a", None, "I", "t_20240101.parquet"), 2: ("b", "new", "U", "t_20240102.parquet"),
                   3: ("c", None, "I", "t_20240102.parquet")}
