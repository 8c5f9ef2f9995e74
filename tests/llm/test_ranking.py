"""Search, resampling and token counts against plain versions on small made-up rows, odd ones included."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from strata.llm import lexical_search, target_sampling, token_counts as counting
from strata.llm.lexical_search import best_documents
from strata.llm.target_sampling import resample_to_target
from strata.llm.token_counts import token_counts
from strata.llm.tokens import read_spec

SCHEMA = "doc_id long, text string, score string, rank string, query string, n string"
WORDS = ["the", "of", "Über", "ñandú", "x1", "7", "straße", "don't", "½", "ÀB", "日本語", "q" * 70]


def _texts():
    pick = random.Random(4)
    rare = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n\t.,", "one", "A-b_c", "x" * 50_000, "w" * 80 + " " + "v" * 64 + " end", "it's  so\r\n\n odd   ", "a<|endoftext|>b", "new \U000107bb՘ letters \U0001f9ff"]
    texts += [" ".join(pick.choice(WORDS if pick.random() < 0.6 else rare) for _ in range(n)) for n in [*range(1, 60), 19, 20, 21, 3000]]
    return texts + texts[-8:] + texts[-3:]  # exact copies tie


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s", "r", "q", "n") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[20], (None, "the of w1 w2", None, None, None, None)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def queries(spark):
    rows = [(i, " ".join(t.split()[:25])) for i, t in enumerate(_texts()[12:60:4])]
    rows += [(100, None), (101, " . "), (102, "nowhere found"), (103, "the the the OF w5"), (103, "w7 w8"), (None, "Straße w9 ½")]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "item_id long, text string, score string")


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _found_by_hand(docs, queries, most):
    held = [(d["doc_id"], Counter(_words(d["text"]))) for d in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    rows = []
    for q in queries:
        scored = []
        for doc_id, c in held:
            m = 75 + 25 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in _words(q["text"]))
            scored.append((-score, doc_id is not None, doc_id or 0, doc_id))
        rows += [(q["item_id"], rank, x[3], -x[0]) for rank, x in enumerate(sorted(scored)[:most], 1) if x[0] < 0]
    return Counter(rows)


@pytest.mark.parametrize("block, impacts, at_once, most", [(64, 500_000, 2_000_000, 20), (2, 500_000, 2_000_000, 3), (3, 150, 400, 5)])
def test_search_finds_the_best(docs, queries, monkeypatch, block, impacts, at_once, most):
    for name, value in (("BLOCK", block), ("IMPACTS_AT_ONCE", impacts), ("QUERIES_AT_ONCE", at_once)):
        monkeypatch.setattr(lexical_search, name, value)
    found = best_documents(docs, queries, most)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == _found_by_hand(docs.collect(), queries.collect(), most)


def test_blocks_are_skipped_only_below_the_needed_score():
    """A block out of reach is not scored, and nothing that belongs to the best is lost."""
    import numpy as np

    pick = np.random.default_rng(1)
    n, sizes = 400, np.full(400, 3)
    term = np.concatenate([np.sort(pick.choice(12, 3, replace=False)) + 12 * (i % 4) for i in range(n)])
    impact = pick.integers(1, 1000, len(term)) * np.where(np.repeat(np.arange(n), 3) % 4 == 0, 50, 1)
    weight = np.full(48, 7)
    impacts = lexical_search.Impacts(sizes, term, impact, weight)
    scored = []
    plain = impacts.scores
    impacts.scores = lambda docs, weights: scored.extend(docs) or plain(docs, weights)
    asked = np.array([0, 1, 2, 13, 26])
    query = lexical_search.Query(asked, weight[asked])
    ((_, docs, scores),) = lexical_search.search(impacts, [query], np.arange(48), 5)
    full = np.zeros(n, dtype=np.int64)
    np.add.at(full, np.repeat(np.arange(n), 3), np.where(np.isin(term, asked), 7 * impact, 0))
    assert sorted(scores)[-5:] == sorted(full)[-5:]
    assert len(scored) == len(set(scored)) < np.count_nonzero(full)


def test_search_in_empty_tables(docs, queries):
    assert best_documents(docs.limit(0), queries).collect() == []
    assert best_documents(docs, queries.limit(0)).collect() == []
    assert best_documents(docs.where("doc_id < 3"), queries).collect() == []


def _runs(text):
    words = _words(text)
    return [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def _bucket(run):
    return zlib.crc32(run.encode()) % 10_000


def test_resampling_by_hand(docs, queries, monkeypatch):
    monkeypatch.setattr("strata.llm.word_batches.AT_ONCE", 3_000)  # texts are joined in several batches
    rows = docs.collect()
    corpus = Counter(_bucket(r) for d in rows for r in _runs(d["text"]))
    target = Counter(_bucket(r) for q in queries.collect() for r in _runs(q["text"]))
    expected = []
    for d in rows:
        runs = _runs(d["text"])
        gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (corpus.total() + 10_000) / ((corpus[b] + 1) * (target.total() + 10_000))))
        weight = sum(gain(_bucket(r)) for r in runs)
        h = int(hashlib.sha256(f"42:{'' if d['doc_id'] is None else d['doc_id']}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append([d["doc_id"], len(_words(d["text"])), len(runs), weight, score, None])
    able = sorted((x for x in expected if x[1] >= 20), key=lambda x: (-x[4], x[0]))
    for rank, x in enumerate(able[: len(able) * 20 // 100], 1):
        x[5] = rank
    found = resample_to_target(docs, queries, percent=20)
    assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected))


def test_resampling_empty_tables(docs, queries):
    assert resample_to_target(docs.limit(0), queries).collect() == []
    assert resample_to_target(docs, queries.limit(0)).count() == docs.count()


def test_runs_of_words_do_not_cross_texts():
    buckets, text, n_words = target_sampling.RunHasher().runs(["a b", None, "", "c", "d e f"])
    assert n_words.tolist() == [2, 0, 0, 1, 3]
    assert sorted(zip(text, buckets)) == sorted((i, _bucket(r)) for i, t in enumerate(["a b", "", "", "c", "d e f"]) for r in _runs(t))


@pytest.mark.parametrize("remembered, long_text", [(1_000_000, 1_000_000), (60, 100)])
def test_token_counts_equal_the_tokenizer(docs, monkeypatch, remembered, long_text):
    spec = read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain = Tokenizer.from_str(spec)
    expected = Counter((d["doc_id"], len((d["text"] or "").encode()), len(plain.encode(d["text"] or "", add_special_tokens=False).ids)) for d in docs.collect())
    assert Counter(map(tuple, token_counts(docs, spec).collect())) == expected
    assert token_counts(docs.limit(0), spec).collect() == []
    # Words forgotten and met again, and long texts, count alike.
    monkeypatch.setattr(counting, "REMEMBERED", remembered)
    monkeypatch.setattr(counting, "LONG_TEXT", long_text)
    lengths = counting.WordLengths(spec, {" the": 1})
    for d in docs.collect():
        assert lengths.count(d["text"] or "") == len(plain.encode(d["text"] or "", add_special_tokens=False).ids)


def test_token_counts_need_a_byte_level_tokenizer(docs):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts(docs, read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
