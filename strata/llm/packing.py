"""Pack token pieces of documents into as few fixed-length sequences as possible.

The plan needs only how many pieces there are of each length, so it is made
from one small table whatever the corpus holds. Sets of lengths that provably
dominate every alternative (Martello and Toth's criterion) are fixed first;
best fit, longest first, packs what is left. Every piece then finds its place
from its rank among the pieces of its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import binary_column, written
from strata.llm.tokens import encoded

#: (length, how many in each sequence) in order, and the number of such sequences.
Filled = tuple[tuple[tuple[int, int], ...], int]


def token_pieces(docs: DataFrame, spec: str, end_id: int, capacity: int) -> DataFrame:
    """Cut every document's ids into pieces of ``capacity``; only a first piece may be shorter.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length`` and ``ids`` (little-endian 4-byte integers). A null
    text counts as empty and yields the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, sizes in encoded(batches, spec, end_id):
            pieces = (sizes + capacity - 1) // capacity
            of = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = (sizes - (pieces - 1) * capacity)[of]
            length = np.where(piece == 0, first, capacity)
            start = np.where(piece == 0, 0, first + (piece - 1) * capacity)
            yield pa.record_batch(
                [doc_ids.take(pa.array(of)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), binary_column(ids, length)],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def dominating_partners(left: np.ndarray, size: int, capacity: int) -> tuple[int, ...] | None:
    """Lengths to put with one piece of ``size`` such that no other choice can save a sequence.

    ``left`` counts the pieces of each length. A set dominates when the pieces
    of any other feasible set could take the places its own pieces had
    elsewhere. None if no set of up to two partners is proved to dominate.
    """
    room, rest = capacity - size, left.copy()
    rest[size] -= 1
    present = np.flatnonzero(rest)
    small = np.repeat(present[:3], np.minimum(rest[present[:3]], 3))[:3]
    if not len(small) or small[0] > room:
        return ()
    largest = int(present[present <= room][-1])
    if largest == room or len(small) < 2 or small[:2].sum() > room:
        return (largest,)
    if len(small) == 3 and small.sum() <= room:
        return None
    # Two more fit at most. One piece as long as the best pair takes that pair's place.
    best = 0
    for a in present[present <= room]:
        fits = present[(present <= min(a, room - a)) & ((present != a) | (rest[present] > 1))]
        best = max(best, int(a + fits[-1]) if len(fits) else 0)
    if largest >= best:
        return (largest,)
    rest[largest] -= 1
    second = np.flatnonzero(rest[: room - largest + 1])
    if len(second):
        longer = present[present > second[-1]]
        two = np.repeat(longer[:2], np.minimum(left[longer[:2]], 2))[:2]
        if len(two) < 2 or two.sum() > room:  # no pair has both pieces longer than the second
            return (largest, int(second[-1]))
    return None


def fix_dominating(left: np.ndarray, capacity: int) -> list[Filled]:
    """Take dominating sets out of ``left`` until none is found."""
    fixed: list[Filled] = []
    before = -1
    while before != len(fixed):
        before = len(fixed)
        for size in range(capacity, 0, -1):
            while left[size] and (partners := dominating_partners(left, size, capacity)) is not None:
                held = defaultdict(int)
                for x in (size, *partners):
                    held[x] += 1
                times = int(min(left[x] // n for x, n in held.items()))
                for x, n in held.items():
                    left[x] -= n * times
                fixed.append((tuple(held.items()), times))
    return fixed


def best_fit(left: np.ndarray, capacity: int) -> list[Filled]:
    """Pack all pieces counted in ``left``, longest first, each where the least room remains."""
    by_room: dict[int, list[Filled]] = defaultdict(list)
    for size in range(capacity, 0, -1):
        n = int(left[size])
        while n:
            room = next((r for r in range(size, capacity) if by_room[r]), capacity)
            held, sequences = by_room[room].pop() if room < capacity else ((), n)
            # The fullest sequence stays the best fit until it has no room for another such piece.
            each = min(room // size, n)
            used = min(sequences, n // each)
            if room < capacity and used < sequences:
                by_room[room].append((held, sequences - used))
            by_room[room - each * size].append(((*held, (size, each)), used))
            n -= each * used
    return [x for group in by_room.values() for x in group]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Filled]:
    """Fill sequences of ``capacity`` with ``counts`` pieces of each length."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for size, n in counts.items():
        left[size] = n
    return fix_dominating(left, capacity) + best_fit(left, capacity)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    Columns of these names are replaced. Pieces of one sequence lie without
    gaps from offset 0. An empty table yields an empty one.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = written(
        pieces.select(F.struct("*").alias("kept"), F.col("length").cast("long").alias("size"), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "pieces"
    )
    by_part = rows.groupBy("size", "part").agg(F.count("*").alias("n"))
    counts = {r["size"]: r["n"] for r in by_part.groupBy("size").agg(F.sum("n").alias("n")).collect()}  # at most `capacity` rows

    slots, following, sequence = [], defaultdict(int), 0
    for held, sequences in plan_sequences(counts, capacity):
        offset = 0
        for size, each in held:
            slots.append((size, following[size], each, sequence, offset))
            following[size] += each * sequences
            offset += size * each
        sequence += sequences
    size, first, each, first_sequence, first_offset = np.array(sorted(slots), dtype=np.int64).reshape(-1, 5).T
    # One key for length and rank; ranks stay below 2 ** 50.
    keys = (size << 50) + first

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, rank = batch.column("size").to_numpy(), batch.column("rank").to_numpy()
            slot = np.searchsorted(keys, (own << 50) + rank, side="right") - 1
            nth = rank - first[slot]
            yield pa.record_batch(
                [batch.column("kept"), pa.array(first_sequence[slot] + nth // each[slot]), pa.array(first_offset[slot] + nth % each[slot] * own)],
                names=["kept", "sequence_id", "offset"],
            )

    earlier = by_part.select("size", "part", (F.sum("n").over(Window.partitionBy("size").orderBy("part")) - F.col("n")).alias("earlier"))
    nth = F.row_number().over(Window.partitionBy("size", "part").orderBy("row")) - 1
    ranked = rows.join(earlier, ["size", "part"]).select("kept", "size", (F.col("earlier") + nth).alias("rank"))
    kept = rows.schema["kept"].dataType.simpleString()
    return ranked.mapInArrow(place, f"kept {kept}, sequence_id bigint, offset bigint").select("kept.*", "sequence_id", "offset")
