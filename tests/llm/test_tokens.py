"""Piecewise tokenising equals encoding whole texts."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import tokens

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXTS = [
    "", " ", "\n\n", "a", " a", "a ", "Hello, world.", "one  two\n\nthree \n four", "don't. we'll, 'tis", "3.14, 2..5 ...", "x.\ty,\r\nz", "É à œuvre ÉCOLE, ß.", "naïvé é.",
    "ΣΑΣ ΣΑΣ. İstanbul", "日本語 の 文。", "a\x1fb c", "a\x1c b", "<|endoftext|> x<|endoftext|>", "### end.### &&&, $$$.", "a_b. _., 5% .,", "word word  x", "👩‍👩‍👧 ok.", "ａ ﬁ. Ǆ",
]


def _loaded(name):
    return tokens.PieceTokenizer(tokens.read_spec(os.path.join(os.environ["TOKENIZER_DIR"], name)))


def _same(own, texts):
    ids, sizes = own.encode(texts)
    for text, found in zip(texts, np.split(ids, np.cumsum(sizes)[:-1])):
        assert found.tolist() == own.tokenizer.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", FILES)
def test_listed_texts(name, monkeypatch):
    own = _loaded(name)
    _same(own, [*TEXTS, None])
    monkeypatch.setattr(tokens, "REMEMBERED", 20)
    for _ in range(2):
        _same(own, TEXTS)
        assert len(own.pieces) <= 20


@pytest.mark.parametrize("name", FILES)
def test_any_text(name):
    own = _loaded(name)
    part = st.one_of(st.sampled_from([" ", "\n", ".", ",", "'", "'s", "é", "É", "A", "the", "1", "#", "\t", "  "]), st.characters(exclude_categories=["Cs"]))

    @settings(max_examples=400, deadline=None)
    @given(st.lists(part, max_size=12).map("".join))
    def check(text):
        _same(own, [text])

    check()
