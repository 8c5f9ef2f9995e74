"""Stages of the corpus pipeline on rows that share an id or have none."""

from collections import Counter

import pytest

import corpus_pipeline
from strata.llm.mixing import mixed_documents

SCHEMA = "doc_id long, text string, source string"


def _text(name, n=40):
    return " ".join(f"{name}{i}" for i in range(n))


@pytest.mark.parametrize("stage", [corpus_pipeline.without_exact_copies, corpus_pipeline.without_near_copies])
def test_one_row_of_each_group_stays(spark, stage):
    rows = [(1, _text("a"), "s")] * 3 + [(None, _text("b"), "s"), (None, _text("b"), "t"), (2, _text("c"), "s"), (None, _text("c"), "s"), (2, _text("d"), "s")]
    found = stage(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert found.columns == ["doc_id", "text", "source"]
    assert Counter(r["text"] for r in found.collect()) == Counter(_text(x) for x in "abcd")


def test_rows_without_id_are_mixed_by_source(spark):
    rows = [(None, _text(f"a{i}_", 10), "a") for i in range(40)] + [(None, _text(f"b{i}_", 10), "b") for i in range(40)]
    found = Counter(r["source"] for r in mixed_documents(spark.createDataFrame(rows, SCHEMA), weights=(1, 3)).collect())
    assert found == {"a": 20, "b": 60}
