"""Near duplicates among vectors by a pigeonhole join over subspaces.

Unit vectors whose cosine is at least c lie within a squared distance of
2 - 2c. After a rotation they are cut into low-dimensional blocks, and the
budget is shared among the blocks in proportion to their dimensions: a pair
within the whole budget is within its share in one block at least. So each
block is range-joined on its own, and the full vectors decide about what any
block finds.

Every two vectors of a label meet in one tile of bounded size, so no link is
missed, and only links leave a tile. The comparisons grow with the square of a
label's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from strata.llm.common import written
from strata.llm.components import with_components

BLOCKS = 4
#: Vectors of a label that a task compares with as many others.
TILE = 8192
#: Vectors that are compared with the rest of a tile at once.
STRIP = 128
#: Added to distances in single precision, so that rounding loses no pair.
SLACK = 1e-5


@lru_cache(maxsize=16)
def _turn(width: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng([3, width]).standard_normal((width, width)))[0]


def _units(lists: pa.ListArray) -> np.ndarray:
    """Lists of one length as unit vectors."""
    vectors = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _block_sides(units: np.ndarray, least: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each block two matrices; a pair is within the block's share where their product is not positive."""
    sides = []
    for block in np.array_split(units @ _turn(units.shape[1]), min(BLOCKS, units.shape[1]), axis=1):
        share = (2 - 2 * least) * block.shape[1] / units.shape[1] + SLACK
        square, one = (block**2).sum(axis=1, keepdims=True), np.ones((len(block), 1))
        sides.append((np.hstack([block, square - share, one]).astype(np.float32), np.hstack([-2 * block, one, square]).astype(np.float32)))
    return sides


def _cosines(units: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each pair of rows, some megabytes of them at a time."""
    step = max(1, (1 << 21) // units.shape[1])
    return np.concatenate([np.einsum("ij,ij->i", units[a[k : k + step]], units[b[k : k + step]]) for k in range(0, len(a), step)])


def linked_pairs(units: np.ndarray, left: int | None, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows whose cosine is ``least`` or more, each once, in runs.

    The first ``left`` rows are compared with the others, or all with one another if it is None.
    """
    sides, last = _block_sides(units, least), len(units) if left is None else left
    for start in range(0, last, STRIP):
        end, low = min(start + STRIP, last), start if left is None else left
        near = np.zeros((end - start, len(units) - low), dtype=bool)
        for one, other in sides:
            near |= one[start:end] @ other[low:].T <= 0
        if left is None:
            near = np.triu(near, 1)
        dense = np.count_nonzero(near) * 32 > near.size
        if dense:
            near &= units[start:end] @ units[low:].T >= least
        a, b = np.nonzero(near)
        a, b = a + start, b + low
        if len(a) and not dense:
            linked = _cosines(units, a, b) >= least
            a, b = a[linked], b[linked]
        if len(a):
            yield a, b


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hang the groups of linked rows onto their least row; ``root`` has each row's so far."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def _linked(tile: pa.RecordBatch, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of one tile, the rows with links, how many each has, and the least row it is connected with."""
    part, copies = tile.column("part").to_numpy(), tile.column("copies").to_numpy()
    first, second = tile.column("left")[0].as_py(), tile.column("right")[0].as_py()
    left = None if first == second else int(np.count_nonzero(part == first))
    found, root = np.zeros(len(part)), np.arange(len(part))
    for a, b in linked_pairs(_units(tile.column("embedding")), left, least):
        found += np.bincount(a, copies[b], len(part)) + np.bincount(b, copies[a], len(part))
        root = _join(root, a, b)
    rows = tile.column("row").to_numpy()
    return rows[found > 0], found[found > 0].astype(np.int64), rows[root[found > 0]]


def _tile_links(least: float):
    """Compare the vectors of each tile; a tile's rows follow each other, over any number of batches."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in chain(batches, [None]):
            if batch is None:
                pieces = [None]
            else:
                keys = np.stack([batch.column(c).to_numpy() for c in ("id", "left", "right")])
                cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), len(batch)]
                pieces = [batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a]
            for piece in pieces:
                if held and (piece is None or any(piece.column(c)[0] != held[0].column(c)[0] for c in ("id", "left", "right"))):
                    found = _linked(pa.concat_batches(held), least)
                    yield pa.record_batch([pa.array(c) for c in found], names=["row", "links", "root"])
                    held = []
                if piece is not None:
                    held.append(piece)

    return compare


def linked_vectors(vectors: DataFrame, least: float = 0.93, tile: int = TILE) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more.

    Returns for every row ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (one row of each
    component). A vector links with nothing if it or its label is null, if it
    is empty or zero, or holds null or non-finite numbers; nor do vectors of
    different length. Equal vectors are compared once.

    Every link is found, and no pair below the bound is linked. Labels of over
    ``tile`` vectors are cut into parts, and every two parts meet in a task.
    """
    kind = vectors.schema["embedding"].dataType
    single = isinstance(kind, ArrayType) and isinstance(kind.elementType, FloatType)
    kind = "array<float>" if single else "array<double>"
    embedding = F.col("embedding").cast(kind).alias("embedding")
    rows = written(vectors.select("vec_id", F.col("label").cast("string").alias("label"), embedding, F.monotonically_increasing_id().alias("row")), "vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    same = usable.groupBy("label", "embedding").agg(F.min("row").alias("first"), F.count("*").alias("copies"))
    members = written(usable.join(same, ["label", "embedding"]).select("row", "first", "copies"), "members")

    firsts = written(members.where("row = first").select("row", "copies").join(usable, "row").withColumn("width", F.size("embedding")), "firsts")
    sizes = firsts.groupBy("label", "width").agg(F.count("*").alias("size")).where("size > 1")
    # Numbered once, so that every task sees the same numbers.
    labels = written(sizes.select("label", "width", F.monotonically_increasing_id().alias("id"), F.ceil(F.col("size") / tile).alias("parts")), "labels")
    split = firsts.join(labels, ["label", "width"]).withColumn("part", F.pmod(F.xxhash64("row"), "parts"))
    tiles = split.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    tile_key = ["id", "left", "right"]
    tiles = tiles.select("id", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"), "part", "row", "copies", "embedding")
    met = tiles.repartition(*tile_key).sortWithinPartitions(*tile_key, "part")
    found = written(met.mapInArrow(_tile_links(least), "row bigint, links bigint, root bigint"), "tile-links")

    links = found.groupBy(F.col("row").alias("first")).agg(F.sum("links").alias("others"))
    counted = members.join(links, "first", "left").select("row", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    edges = found.select(F.col("row").alias("a"), F.col("root").alias("b")).union(members.select("row", "first"))
    out = with_components(rows.select("row", "vec_id").join(counted, "row", "left"), edges, "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", "kept")
