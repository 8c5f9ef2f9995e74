"""Which languages are learned."""

import numpy as np

from strata.llm.language import BUCKETS, LanguageModel, _sequences, fit_languages


def test_rare_languages_are_learned(spark):
    """Made-up texts: one language has 3 documents among 3,000 of another, or only rows without an id."""
    rows = [(i, f"balo kori {i}", "x") for i in range(3000)] + [(i, f"fjwy qyfj {i}", "y") for i in range(3000, 3003)]
    rows += [(None, "zuzu", "z")] * 50
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most=20)
    assert model.languages == ["x", "y", "z"]


def test_texts_without_letters_have_no_language():
    counts = {lang: np.bincount(_sequences([text])[0], minlength=BUCKETS) for lang, text in (("a", "abc " * 9), ("b", "xyz " * 9))}
    names, score, _ = LanguageModel.fit(counts).predict(["½ ²", "12 ..", None, "abc ½"])
    assert names == ["und", "und", "und", "a"] and score[0] == 0
