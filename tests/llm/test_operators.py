"""Operators against brute force on small made-up rows, odd ones included."""

import random
import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from tokenizers import Tokenizer

from pyspark.sql import functions as F

from strata.llm import exact_dedup, huffman, mixing, near_dedup, packing, token_store, toxicity
from strata.llm.backoff_scores import backoff_scores
from strata.llm.language import fit_languages, with_language
from strata.llm.mixing import mix_sources, mixed_documents, source_targets
from strata.llm.quality_rules import fit_rules, with_quality
from strata.llm.tokens import read_spec
from strata.llm.toxicity import fit_grammar, with_toxicity
from strata.llm.vector_links import linked_vectors

SCHEMA = "doc_id long, text string, lang string, source string, row string, name string, kept string, size string"


def _words(random, n):
    return [random.choice(["ba", "ko", "ri", "tu", "me", "sa"]) + random.choice(["lo", "ni", "pe", "da", "gu"]) + random.choice(["", "s", "n"]) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with exact and near copies, nulls, empties, a very long one, and columns named like the operators' own."""
    random = np.random.default_rng(1)
    base = _words(random, 300)
    texts = [None, "", " \n\t", "one", "One", "a b c", "x" * 40_000, " ".join(_words(random, 20_000)), " ".join(base), "\n".join(base), " ".join(base).upper()]
    for k in (2, 5, 12, 40):
        texts.append(" ".join(base[:-k] + _words(random, k)))
    texts += [" ".join(_words(random, int(n))) for n in random.integers(1, 900, 40)]
    rows = [(i, t, None if i % 7 == 0 else "xy"[i % 2], None if i % 11 == 0 else f"s{i % 3}", "r", "n", "k", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _spec(name):
    return read_spec(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _components(ids, links):
    least = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.mark.parametrize("counts, limit", [([5], 16), ([1, 1], 1), ([1, 2, 4, 8, 16, 32, 64, 128], 4), (list(range(1, 300)), 10)])
def test_codes_round_trip(counts, limit):
    symbols = np.arange(len(counts)) * 3 + 1
    lengths = huffman.code_lengths(np.array(counts), limit)
    assert lengths.max() <= limit and (len(counts) == 1 or sum(2.0**-lengths) == 1)
    book = huffman.Codebook(symbols, lengths)
    ids = np.random.default_rng(0).choice(symbols, 5_000)
    sizes = np.array([1, 127, 128, 129, 4_615])
    data, n_bytes, marks = book.encode(ids, sizes)
    assert (book.decode(data, n_bytes, sizes, marks) == ids).all()


def test_token_store_round_trip(spark, docs, empty, tmp_path):
    for name, table in (("some", docs.union(docs.limit(3))), ("none", empty)):
        token_store.write_token_store(token_store.token_ids(table, _spec("word_bpe_49k.json"), 2), f"{tmp_path}/{name}")
        found = token_store.read_token_store(spark, f"{tmp_path}/{name}").orderBy("start").collect()
        texts = [r["text"] for r in table.orderBy("doc_id").collect()]
        plain = Tokenizer.from_str(_spec("word_bpe_49k.json"))
        at = 0
        assert len(found) == len(texts)
        for row, text in zip(found, texts):
            ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
            assert (row["start"], row["n_tokens"], np.frombuffer(row["ids"], "<u4").tolist()) == (at, len(ids), ids)
            at += len(ids)


@pytest.mark.parametrize("block", [exact_dedup.BLOCK, 7])
def test_exact_copies(docs, empty, block):
    table = docs.where("length(coalesce(text, '')) < 5000")
    groups = defaultdict(list)
    for r in table.collect():
        groups[re.sub(r"[\x20\x09-\x0D]", "", r["text"] or "")].append((-len(r["text"] or ""), r["doc_id"]))
    want = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    assert {tuple(r) for r in exact_dedup.exact_copies(table, block).collect()} == want
    assert exact_dedup.exact_copies(empty).count() == 0
    twice = exact_dedup.exact_copies(table.where("doc_id = 5").union(table.where("doc_id = 5"))).collect()
    assert [r["group_size"] for r in twice] == [2, 2] and sum(r["kept"] for r in twice) == 1


def test_near_copies_around_the_bound(spark, monkeypatch):
    """Many versions of one text, most of them just too different from each other, in small tiles."""
    monkeypatch.setattr(near_dedup, "TILE", 3000)
    chance = random.Random(4)
    base = [f"w{i}" for i in range(220)]
    texts = []
    for _ in range(90):
        words = list(base)
        for at in chance.sample(range(220), 4):
            words[at] = f"x{chance.random()}"
        texts.append(" ".join(words))
    sets = [set(s.tolist()) for s in near_dedup.shingle_sets(texts)]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    assert 10 < len(set(root)) < 90
    found = near_dedup.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))


def test_shingle_sets_match_word_tuples(monkeypatch):
    """Sets of texts hashed together equal those of texts hashed alone, whatever their words and spaces."""
    texts = [None, "", " \t", "a", "A", "a b c d", "a  B\tc\nd e f", "a b c d e f", "é a b c d", "É a b c d", "a b " * 9, "\x1ca b", "x" * 999 + " y", " " * 999 + "x", "a b c d e " * 99]
    monkeypatch.setattr(near_dedup, "BYTES", 200)
    found = near_dedup.shingle_sets(texts)
    expected = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        expected.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    sets = [set(s.tolist()) for s in found]
    assert [len(s) for s in found] == [len(s) for s in expected]
    assert [[len(a & b) for b in sets] for a in sets] == [[len(a & b) for b in expected] for a in expected]
    signed = near_dedup.signatures(found)
    assert all((near_dedup.signatures([s]) == row).all() for s, row in zip(found, signed))


def test_near_copies(docs, empty):
    sets = {}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").lower())
        sets[r["doc_id"]] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    least = _components(sets, links)
    assert len(links) > 8
    found = near_dedup.near_copies(docs).collect()
    assert {tuple(r) for r in found} == {(i, len(s), least[i], least[i] == i) for i, s in sets.items()}
    assert near_dedup.near_copies(empty).count() == 0


def test_linked_vectors(spark):
    random = np.random.default_rng(4)
    centre = random.standard_normal((6, 16))
    vectors = [(centre[i % 6] + random.standard_normal(16) * random.choice([0.05, 0.25, 0.4])).tolist() for i in range(150)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, vectors[0], vectors[0], [1.0, 2.0]]
    rows = [(i, v, None if i == 149 else i % 2) for i, v in enumerate(vectors + odd)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, k in rows if k is not None and (i < 150 or v is vectors[0])}
    links = [(a, b) for a in unit for b in unit if a < b and a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93]
    counts, least = Counter(i for pair in links for i in pair), _components(range(len(rows)), links)
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {tuple(r) for r in found} == {(i, counts[i], least[i], least[i] == i) for i in range(len(rows))}
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_linked_vectors_of_large_labels(spark):
    """Once a label is cut into parts, no link is invented and none is lost."""
    random = np.random.default_rng(8)
    centre = random.standard_normal((300, 64))
    vectors = np.repeat(centre, 5, axis=0) + random.standard_normal((1500, 64)) * random.choice([0.1, 0.25], (1500, 1))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.93) & ~np.eye(1500, dtype=bool)
    table = spark.createDataFrame([(i, v.tolist(), "a") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label string")
    found = {r["vec_id"]: r["n_links"] for r in linked_vectors(table, tile=20).collect()}
    counts = np.array([found[i] for i in range(1500)])
    assert (counts == links.sum(axis=1)).all()


def test_targets_are_shared_and_capped():
    assert source_targets({"a": 100, "b": 100}, (1, 3), 3.0) == {"a": 50.0, "b": 150.0}
    assert source_targets({"a": 98, None: 1, "b": 1}, (1, 2, 3), 3.0) == {"a": 94.0, "b": 3.0, None: 3.0}
    assert source_targets({"a": 0}, (1,), 3.0) == {"a": 0.0}


def test_mix_meets_targets(docs, empty):
    table = docs.where("doc_id != 7")
    rows = mix_sources(table).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(table).collect()))
    source = {r["doc_id"]: r["source"] for r in table.collect()}
    taken, target = Counter(), {}
    for r in rows:
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert all(0 <= target[s] - taken[s] + 1e-6 and target[s] - taken[s] <= max(60, 0.05 * target[s]) for s in target)
    mixed = Counter(r["doc_id"] for r in mixed_documents(table).collect())
    assert mixed == Counter({r["doc_id"]: r["copies"] for r in rows if r["copies"]})
    assert mix_sources(empty).count() == 0


def test_mix_draws_by_unequal_chances(spark):
    """Long documents are likelier, those that reach a chance of 1 are certain, and the order is that of the ratios."""
    sizes = [1 + i % 40 for i in range(400)] + [900]
    rows = [(i, " ".join(["w"] * n), "a") for i, n in enumerate(sizes)] + [(1000 + i, "w " * 50, "b") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in mix_sources(docs, weights=(1, 3)).collect()}
    words = found[0]["target"]
    factor = mixing.chance_per_word(np.array([*range(1, 41), 900]), np.array([10] * 40 + [1]), words)
    chance = [min(1.0, factor * n) for n in sizes]
    assert chance[400] == 1 and sum(c * n for c, n in zip(chance, sizes)) == pytest.approx(words)
    hashes = {r["doc_id"]: r["h"] for r in docs.select("doc_id", F.xxhash64("doc_id", "text", F.lit(17)).alias("h")).collect()}
    odds = lambda p: p / (1 - p) if p < 1 else math.inf
    ratio = {i: odds(((hashes[i] % 2**64 >> 11) + 0.5) / 2**53) / odds(c) for i, c in enumerate(chance)}
    left, drawn = words, set()
    for i in sorted(ratio, key=ratio.get):
        if sizes[i] <= left:
            drawn.add(i)
            left -= sizes[i]
    assert {i for i in range(401) if found[i]["copies"]} == drawn


def test_aimed_insults_weigh_no_less():
    """Made-up counts where bare insults are the surer sign."""
    attacks = np.zeros((400, 6), dtype=int)
    attacks[:60, 0], attacks[60:120, 1] = 1, 1
    labels = np.zeros(400)
    labels[:60], labels[60:80] = 1, 1
    weights, intercept = toxicity._fit_weights(attacks, labels)
    bare, aimed = toxicity.ToxicGrammar(frozenset(), (), weights, intercept).score(np.array([[1, 0, 0, 0, 0, 0], [0, 1, 0, 0, 0, 0]]))
    assert aimed >= bare > 0.3


def test_mix_fills_up_after_a_long_document(spark):
    """A document too long for the target does not keep the thousands of short ones behind it out."""
    rows = [(i, "w", "a") for i in range(8000)] + [(8000, "w " * 9000, "a"), (8001, "w " * 17_000, "b")]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 3)).collect()
    assert {r["target"] for r in found if r["doc_id"] <= 8000} == {8500.0}
    assert {r["doc_id"]: r["copies"] for r in found} == {i: 1 for i in range(8002)} | {8000: 0}


@pytest.mark.parametrize("seed", range(4))
def test_plan_holds_every_piece_once(seed):
    random = np.random.default_rng(seed)
    counts = dict(Counter(random.integers(1, [20, 12, 20, 8][seed] + 1, 300).tolist()))
    used, total = Counter(), 0
    for held, times in packing.plan_sequences(counts, 20):
        assert sum(size * n for size, n in held) <= 20
        total += times
        for size, n in held:
            used[size] += n * times
    assert dict(used) == counts
    assert total <= math.ceil(sum(s * n for s, n in counts.items()) / 20) * 1.1 + 1


def test_dominating_partners():
    def left(*sizes):
        return np.bincount(sizes, minlength=11)

    assert packing.dominating_partners(left(10), 10, 10) == ()
    assert packing.dominating_partners(left(6, 4, 3, 1), 6, 10) == (4,)
    assert packing.dominating_partners(left(6, 3, 3, 2, 2), 6, 10) is None


def test_packed_pieces(docs, empty):
    spec = _spec("byte_bpe_50k.json")
    rows = packing.pack(packing.token_pieces(docs, spec, 2, 256), 256).collect()
    plain, by_doc, by_sequence = Tokenizer.from_str(spec), defaultdict(dict), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]][r["piece"]] = r
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for r in docs.collect():
        pieces = [p for _, p in sorted(by_doc[r["doc_id"]].items())]
        ids = b"".join(p["ids"] for p in pieces)
        assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(r["text"] or "", add_special_tokens=False).ids, 2]
        assert all(p["length"] == 256 for p in pieces[1:]) and pieces[0]["start"] == 0
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.pack(packing.token_pieces(empty, spec, 2, 256), 256).count() == 0


@pytest.mark.parametrize("how, order", [({}, 3), ({"order": 2}, 2)])
def test_backoff_scores(docs, empty, how, order):
    def grams(words):
        return Counter(tuple(words[i : i + n]) for n in range(1, order + 1) for i in range(len(words) - n + 1))

    odd = docs.sparkSession.createDataFrame([(900, "Don't stop, ÉTÉ_½ e\u0301te! don t"), (901, "don t stop... été ½"), (902, "a a a a b a")], "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(odd)
    texts = {r["doc_id"]: regex.findall(r"[\p{L}\p{M}\p{N}]+", (r["text"] or "").lower()) for r in rows.collect()}
    counts, n_words = sum(map(grams, texts.values()), Counter()), sum(map(len, texts.values()))
    for r in backoff_scores(rows, **how).collect():
        words, total = texts[r["doc_id"]], 0.0
        own = grams(words)
        for i in range(len(words)):
            for n in range(min(order, i + 1), 0, -1):
                gram = tuple(words[i + 1 - n : i + 1])
                seen = counts[gram] - own[gram]
                if n == 1:
                    total += math.log((seen + 1) / (n_words - len(words) + 1))
                elif seen > 0:
                    total += math.log(seen / (counts[gram[:-1]] - own[gram[:-1]]))
                    break
                else:
                    total += math.log(0.4)
        assert r["n_words"] == len(words) and r["log_score"] == pytest.approx(total, abs=1e-6)
        assert r["score"] == (pytest.approx(total / len(words)) if words else None)
    assert backoff_scores(empty, **how).count() == 0


def test_classifiers_learn(spark, docs, empty):
    """Made-up texts: noisy ones are bad, ones with an invented insult are toxic, and two languages differ in letters."""
    random = np.random.default_rng(9)
    rows, labels = [], []
    for i in range(600):
        words = _words(random, 60) if i % 2 else ["".join(random.choice(list("fjwyq"), 4)) for _ in range(60)]
        if i % 5 == 0:
            words[int(random.integers(60))] = "blorgel"
        rows.append((i, " ".join(w + "#$%" if i % 3 == 0 else w for w in words), "xy"[i % 2]))
        labels.append((i, int(i % 3 != 0), int(i % 5 == 0)))
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    learn, test = known.where("doc_id < 400"), known.where("doc_id >= 400")
    quality = {r["doc_id"]: r["score"] for r in with_quality(test, fit_rules(learn, marks)).collect()}
    assert all((s >= 0.5) == (i % 3 != 0) for i, s in quality.items())
    toxic = {r["doc_id"]: r["score"] for r in with_toxicity(test, fit_grammar(learn, marks)).collect()}
    assert all((s >= 0.3) == (i % 5 == 0) for i, s in toxic.items())
    model = fit_languages(learn)
    assert all(r["lang_pred"] == "xy"[r["doc_id"] % 2] for r in with_language(test, model).collect())

    none = marks.limit(0)
    for table in (docs, empty):
        n = table.count()
        assert with_quality(table, fit_rules(table, none)).where("score between 0 and 1").count() == n
        assert with_toxicity(table, fit_grammar(table, none)).where("score between 0 and 1").count() == n
        found = with_language(table, fit_languages(table)).collect()
        assert len(found) == n and all(r["lang_pred"] == "und" for r in found if r["doc_id"] in (0, 1, 2))


def test_checksums_are_zlib(spark):
    assert spark.sql("select crc32(x'02000000')").first()[0] == zlib.crc32(b"\x02\x00\x00\x00")
