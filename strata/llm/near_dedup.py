"""Near duplicates by min-max hashing of word shingles.

Every permutation of the shingles yields two signature values, the shingle
that comes first and the one that comes last, so half as many hash
evaluations fill a signature. Documents that agree in a band of the signature
meet; their full shingle sets decide. Texts with equal sets go on as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import runs, written
from strata.llm.components import component_roots, with_components

WORDS = 5
PERMUTATIONS = 64
#: Signature values in a band. With 32 bands, a pair of similarity 0.75 fails to meet once in 200,000 times.
BAND = 4
#: Signature values give two bits each. Of these 256, a pair of similarity 0.75 differs in 32 on average, with a
#: deviation of 6.3; one of similarity 0.2 differs in 102.
MOST_BITS = 66
SKETCH = ["bits1", "bits2", "bits3", "bits4"]
#: Rows of a bucket that are put in order together.
SPLIT = 10_000
#: Shingles on each side of a tile, about, and what a row counts as at least.
TILE = 500_000
LEAST_WEIGHT = 200
#: Bytes of text, and shingles, that are hashed at once: they and their hashes fit a processor's cache.
BYTES = 100_000
SHINGLES = 25_000

_random = np.random.default_rng(5)
_ODD = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PERMUTED = (_ODD[:PERMUTATIONS] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
#: A random number for each byte; A-Z have those of a-z.
_LETTER = _random.integers(0, 1 << 63, 256, dtype=np.uint64)[np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)]
_BASE = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text's bytes starts, and its hash: a polynomial in its letters."""
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.zeros(len(starts), dtype=np.uint64)
    for own in runs(np.diff(starts, append=len(data)), BYTES):
        first, size = starts[own.start], int(ends[own.stop - 1] - starts[own.start])
        most = 1 << max(17, size.bit_length())
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_LETTER[data[first : first + size]] * _powers(_BASE, most)[:size], out=sums[1:])
        # Taking off the power of its place makes a word's hash the same everywhere.
        hashes[own] = (sums[ends[own] - first] - sums[starts[own] - first]) * _powers(pow(_BASE, -1, 1 << 64), most)[starts[own] - first]
    return starts, _mixed(hashes)


def _joined(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words."""
    n = len(hashes) - width + 1
    total = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        total += _mixed(hashes[k : n + k] * _ODD[128 + k])
    return _mixed(total)


def shingle_sets(texts: list[str | None], size: int = WORDS) -> list[np.ndarray]:
    """For each text, sorted distinct 64-bit hashes of its runs of ``size`` words.

    A shorter text is one run, an empty one or None has none. A-Z count as
    a-z; words part at ASCII white space.
    """
    packed = [(t or "").encode() for t in texts]
    lengths = np.fromiter(map(len, packed), dtype=np.int64, count=len(packed)) + 1
    sets = []
    for some in runs(lengths, BYTES):
        starts, hashes = _word_hashes(np.frombuffer(b" ".join([*packed[some], b""]), dtype=np.uint8))
        bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths[some])]))
        found = _joined(hashes, size) if len(hashes) >= size else hashes[:0]
        for first, end in zip(bounds[:-1], bounds[1:]):
            if end - first >= size:
                own = np.sort(found[first : end - size + 1])
                sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
            else:
                sets.append(_joined(hashes[first:end], end - first) if end > first else hashes[:0])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row for each set: its least and its greatest value under each permutation."""
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    out = np.zeros((len(sets), 2 * PERMUTATIONS), dtype=np.uint64)
    filled = np.flatnonzero(sizes)
    for some in runs(sizes[filled], SHINGLES):
        own = filled[some]
        values = (np.concatenate([sets[i] for i in own]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum(sizes[own]) - sizes[own]
        for k, odd in enumerate(_PERMUTED):
            permuted = values * odd
            out[own, k], out[own, PERMUTATIONS + k] = np.minimum.reduceat(permuted, starts), np.maximum.reduceat(permuted, starts)
    return out


def _signatures(docs: DataFrame) -> DataFrame:
    n_bands = 2 * PERMUTATIONS // BAND

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            sets = shingle_sets(batch.column(1).to_pylist())
            signed = signatures(sets)
            grouped = _mixed(signed).reshape(-1, n_bands, BAND) * _ODD[:BAND]
            bands = _mixed(grouped.sum(axis=2, dtype=np.uint64) + _ODD[128 : 128 + n_bands]).view(np.int64)
            mixed = _mixed(signed)
            bits = np.packbits(np.concatenate([mixed >> np.uint64(63), (mixed >> np.uint64(31)) & np.uint64(1)], axis=1).astype(bool), axis=1).view(np.int64)
            keys = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            offsets = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * n_bands)
            yield pa.record_batch(
                [batch.column(0), pa.array(row + np.arange(len(sets))), pa.array(np.array([len(s) for s in sets], dtype=np.int64)), pa.array(keys, pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(bands.ravel())), *(pa.array(b) for b in np.ascontiguousarray(bits.T))],
                names=["doc_id", "row", "n", "key", "bands", *SKETCH],
            )
            row += len(sets)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, row bigint, n bigint, key binary, bands array<bigint>, " + ", ".join(f"{b} bigint" for b in SKETCH))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and signature bits of two rows allow the similarity asked for."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    differ = sum(F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in SKETCH)
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (differ <= MOST_BITS)


def _full_sets(wanted: DataFrame, rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``row`` and ``found``, its whole set of shingles, for the numbers ``row`` in ``wanted``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(0).to_pylist())
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            flat = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, dtype=np.int64)
            keys = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
            yield pa.record_batch([keys, pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], names=["key", "found"])

    needed = written(wanted.distinct().join(rows.select("row", "doc_id", "key"), "row"), "compared")
    texts = docs.select("doc_id", "text").alias("d").join(needed.alias("r"), F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")), "left_semi").select("text")
    # Rows that share an id yield sets of other rows too; only the wanted keys match.
    return written(texts.mapInArrow(read, "key binary, found array<bigint>").join(needed.select("row", "key"), "key").select("row", "found"), "sets")


def _confirmed(pairs: DataFrame, rows: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of rows whose full shingle sets are similar enough."""
    sets = _full_sets(pairs.select(F.col("a").alias("row")).union(pairs.select("b")), rows, docs)
    common = F.size(F.array_intersect("x.found", "y.found"))
    union = F.size("x.found") + F.size("y.found") - common
    both = pairs.join(sets.alias("x"), F.col("a") == F.col("x.row")).join(sets.alias("y"), F.col("b") == F.col("y.row"))
    return written(both.where(100 * common >= percent * union).select("a", "b").distinct(), "links")


def _tile_links(percent: int):
    """Compare the rows of a tile that ask with all others: one link for each row and group that it is similar to."""

    def compare(tile: pa.Table) -> pa.Table:
        asks = tile.column("asks").to_numpy()
        tile = tile.take(pa.array(np.argsort(asks, kind="stable")))
        row, root = tile.column("row").to_numpy(), tile.column("root").to_numpy()
        found = tile.column("found").combine_chunks()
        sizes = found.value_lengths().to_numpy()
        starts = np.concatenate([[0], np.cumsum(sizes)])
        _, names = np.unique(found.flatten().to_numpy(), return_inverse=True)
        n = len(row) - int(asks.sum())
        answering, mark = names[: starts[n]], np.zeros(len(names), dtype=np.int32)
        a, b = [], []
        for i in range(n, len(row)):
            own = names[starts[i] : starts[i + 1]]
            mark[own] = 1
            common = np.add.reduceat(mark[answering], starts[:n])
            mark[own] = 0
            linked = np.flatnonzero((100 * common >= percent * (sizes[i] + sizes[:n] - common)) & (root[:n] != root[i]))
            _, first = np.unique(root[linked], return_index=True)
            a += [row[i]] * len(first)
            b += row[linked[first]].tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _links_between_groups(placed: DataFrame, rows: DataFrame, docs: DataFrame, percent: int) -> DataFrame | None:
    """Links that join different groups (``root``) of a bucket (``band``), or None if there can be none.

    Rows of a bucket's largest group (``top``) meet only the rest. A row goes
    on if any row of another group may be similar; those rows meet in tiles of
    bounded size, and only links leave a tile.
    """
    top, rest = placed.where("root = top"), placed.where("root != top")
    met = (F.col("x.band") == F.col("y.band")) & (F.col("x.root") != F.col("y.root")) & _may_link("x", "y", percent)
    likely = rest.alias("x").join(placed.alias("y"), met, "left_semi").union(top.alias("x").join(rest.alias("y"), met, "left_semi"))
    likely = written(likely.select("band", "row", "root", (F.col("root") != F.col("top")).alias("asks"), F.greatest("n", F.lit(LEAST_WEIGHT)).alias("weight")), "likely")
    if likely.isEmpty():
        return None
    across, down = F.ceil(F.sum(F.col("weight") * F.col("asks").cast("int")) / TILE), F.ceil(F.sum("weight") / TILE)
    dealt = likely.join(likely.groupBy("band").agg(across.alias("across"), down.alias("down")), "band")

    def part(of: str) -> Column:
        return F.pmod(F.xxhash64("row"), of)

    def every(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(of) - 1))

    asking = dealt.where("asks").select("band", "row", "root", "asks", part("across").alias("x"), every("down").alias("y"))
    answering = dealt.select("band", "row", "root", F.lit(False).alias("asks"), every("across").alias("x"), part("down").alias("y"))
    tiles = asking.union(answering).join(_full_sets(likely.select("row"), rows, docs), "row")
    return written(tiles.groupBy("band", "x", "y").applyInArrow(_tile_links(percent), "a bigint, b bigint").distinct(), "links")


def near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns for every row ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (one row of each group).
    A text without words, or null, has no shingles and no links. Repeated rows
    are copies of each other.
    """
    rows = written(_signatures(docs), "signatures")
    # Rows with equal sets: the first stands for all.
    filled = rows.where("n > 0")
    first = filled.groupBy("key").agg(F.min("row").alias("b"))
    copies = filled.select("key", F.col("row").alias("a")).join(first, "key").where("a != b").select("a", "b")
    distinct = filled.join(first.select("b"), F.col("row") == F.col("b"), "left_semi")

    # Most bands belong to one row alone, so only numbers are shuffled until those are gone.
    narrow = distinct.select("row", "n", *SKETCH)
    banded = distinct.select("row", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("row").alias("pivot"), F.count("*").alias("size")).where("size > 1")
    met = written(written(banded.join(shared, "band"), "shared-bands").join(narrow, "row"), "met")

    # In each bucket, everything is compared with its first row, and with the next one in an order that differs from
    # bucket to bucket: that joins groups whose members are not all similar to the first. Large buckets are split.
    split = F.pmod(F.xxhash64("row"), F.ceil(F.col("size") / SPLIT))
    following = F.lead("row").over(Window.partitionBy("band", split).orderBy(F.xxhash64("row", "band")))
    others = met.select("row", "pivot", following.alias("following")).select("row", F.explode(F.array("pivot", "following")).alias("other"))
    pairs = others.where("row != other").select(F.greatest("row", "other").alias("a"), F.least("row", "other").alias("b"))
    pairs = written(pairs.distinct(), "met-pairs")
    likely = pairs.join(narrow.alias("x"), F.col("a") == F.col("x.row")).join(narrow.alias("y"), F.col("b") == F.col("y.row"))
    links = _confirmed(written(likely.where(_may_link("x", "y", percent)).select("a", "b"), "pairs"), rows, docs, percent)

    # Rows of a bucket that are still apart are compared too; those of its largest group need not meet each other.
    found = component_roots(links)
    placed = met.join(found, F.col("row") == F.col("node"), "left").withColumn("root", F.coalesce("root", "row")).select("band", "row", "n", *SKETCH, "root")
    groups = placed.groupBy("band", "root").agg(F.count("*").alias("size")).groupBy("band").agg(F.max(F.struct("size", "root")).alias("top"), F.count("*").alias("groups"))
    placed = written(placed.join(groups.where("groups > 1").select("band", F.col("top.root").alias("top")), "band"), "apart")
    links = found.select(F.col("node").alias("a"), F.col("root").alias("b"))
    late = _links_between_groups(placed, rows, docs, percent)
    if late is not None:
        links = links.union(late)
    return with_components(rows.select("row", "doc_id", F.col("n").alias("n_shingles")), links.union(copies), "doc_id").select("doc_id", "n_shingles", "component_id", "kept")
