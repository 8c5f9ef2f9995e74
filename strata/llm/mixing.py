"""Mix sources to target weights by sampling whole documents.

Every source has a target in words. Documents first get the whole copies that
the target covers for all of the source; the rest is drawn by Pareto order
sampling. A document's chance grows with its words, so that the target is met
by few whole documents; those that are certain come first. Documents are
ranked by the odds of a random number over the odds of their inclusion, and
taken in that order while they fit the target.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from strata.llm.common import ROW, numbered, written

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Ranks are cut into this many ranges to find where a source's target is reached.
RANGES = 4096
#: From that point on, documents are tried one by one, at least so many of each source at a time.
TRIED = 1000
#: Ranges ``first`` to ``last`` of a source. Of their documents with ``least`` to ``left`` words all are taken, or,
#: if ``tried``, those that still fit ``left`` when their turn comes.
STRETCH = "stretch_of string, first long, last long, least long, left double, tried boolean"


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...], most: float) -> dict[str | None, float]:
    """Share the sum of all sizes among the sources by weight, none above ``most`` times its size.

    Sources in code point order, None last, have the weights in turn. What a
    source cannot take is shared among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    while len(targets) < len(order):
        free = [s for s in order if s not in targets]
        rest, total = sum(sizes.values()) - sum(targets.values()), sum(weight[s] for s in free)
        share = {s: rest * weight[s] / total for s in free}
        full = {s: most * sizes[s] for s in free if share[s] > most * sizes[s]}
        targets |= full or share
    return targets


def chance_per_word(sizes: np.ndarray, docs: np.ndarray, words: float) -> float:
    """The factor that makes ``min(1, factor * size)`` draw ``words`` on average.

    ``docs`` counts the documents of each of the ``sizes``, which are above 0 and different.
    """
    order = np.argsort(-sizes)
    size, n = sizes[order].astype(np.float64), docs[order].astype(np.float64)
    # With the longest documents certain, the others share what these leave.
    left = words - np.concatenate([[0.0], np.cumsum(size * n)[:-1]])
    factor = left / np.cumsum((size**2 * n)[::-1])[::-1]
    fits = factor * size <= 1
    return float(factor[np.argmax(fits)]) if fits.any() else 1.0


def _factors(rows: DataFrame, to_draw: dict[str | None, float]) -> dict[str | None, float]:
    """The chance per word in each source of ``to_draw``. A task gets a row per size of a source."""
    words = rows.sparkSession.createDataFrame(list(to_draw.items()), "of string, words double")
    counts = rows.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))

    def factor(table: pa.Table) -> pa.Table:
        found = chance_per_word(table.column("size").to_numpy(), table.column("n").to_numpy(), table.column("words")[0].as_py())
        return pa.table({"of": table.column("of").slice(0, 1), "factor": pa.array([found], pa.float64())})

    sized = counts.join(F.broadcast(words), F.col("source").eqNullSafe(F.col("of"))).select("of", "size", "n", "words")
    return {r["of"]: r["factor"] for r in sized.groupBy("of").applyInArrow(factor, "of string, factor double").collect()}


def _placed(ranked: DataFrame, stretches: list[tuple], how: str = "inner") -> DataFrame:
    """Documents with the stretch that may take them."""
    table = F.broadcast(ranked.sparkSession.createDataFrame(stretches, STRETCH))
    within = F.col("range").between(F.col("first"), F.col("last")) & F.col("size").between(F.col("least"), F.col("left"))
    return ranked.join(table, F.col("of").eqNullSafe(F.col("stretch_of")) & within, how)


def _try_in_turn(docs: pa.Table) -> pa.Table:
    """Add ``extra``: 1 for each document that fits what those before it leave of ``left``."""
    docs = docs.take(pa.array(np.lexsort([docs.column("hash").to_numpy(), docs.column("rank").to_numpy()])))
    left, extra = docs.column("left")[0].as_py(), []
    for words in docs.column("size").to_pylist():
        extra.append(int(words <= left))
        left -= words * extra[-1]
    return docs.append_column("extra", pa.array(extra, pa.int32()))


def _stretches(ranked: DataFrame, to_draw: dict[str | None, float]) -> list[tuple]:
    """The stretches that draw each source's words, until the target is reached or no document fits.

    Each pass takes whole ranges while their fitting documents do not exceed
    what is left, and tries the next documents in turn. What was too long then
    is left out of the next pass, which goes on through the later ranges.
    """
    found: list[tuple] = []
    going = [(source, 0, RANGES, 0, words, False) for source, words in to_draw.items()]
    in_order = Window.partitionBy("of").orderBy("range")
    while going:
        ranges = (
            _placed(ranked, going)
            .groupBy("of", "range")
            .agg(F.sum("size").alias("words"), F.count("*").alias("n"), F.first("left").alias("left"))
            .withColumn("before", F.sum("words").over(in_order) - F.col("words"))
            .where("before + words > left")
            .withColumn("since", F.sum("n").over(in_order) - F.col("n"))
            .where(F.col("since") < TRIED)
        )
        # One row per source.
        cuts = {r["of"]: r for r in ranges.groupBy("of").agg(F.min("range").alias("first"), F.max("range").alias("last"), F.min("before").alias("before")).collect()}
        tried = []
        for source, first, last, least, left, _ in going:
            cut = cuts.get(source)
            found.append((source, first, cut["first"] - 1 if cut else last, least, left, False))
            if cut:
                tried.append((source, cut["first"], cut["last"], least, left - cut["before"], True))
        found += tried
        columns = _placed(ranked, tried).select("of", "rank", "hash", "size", "left")
        taken = columns.groupBy("of").applyInArrow(
            lambda docs: _try_in_turn(docs).select(["of", "size", "extra"]), "of string, size long, extra int"
        )
        words = {r["of"]: r["words"] for r in taken.groupBy("of").agg(F.sum(F.col("size") * F.col("extra")).alias("words")).collect()} if tried else {}
        going = [(source, last + 1, RANGES, 1, left - words.get(source, 0), False) for source, _, last, _, left, _ in tried]
        going = [x for x in going if x[4] >= 1]
    return found


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0, seed: int = 17, carried: tuple[str, ...] = ()) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``size`` (words; 0 for a null text), ``source_size``,
    ``target`` (words of its source), ``copies`` and ``taken`` (words). A
    source's taken words stay below its target by less than the shortest
    document with words that was left out. The same input gives the same mix.
    Repeated rows count as documents of their own. Columns of ``docs`` named in
    ``carried`` are returned too.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)).cast("long"), F.lit(0))
    rows = written(docs.select("doc_id", *carried, "source", size.alias("size"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("hash")), "sizes")
    # One row per source.
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, most)
    plan, to_draw = [], {}
    for source, words in sizes.items():
        copies = targets[source] / words if words else 0.0
        whole = int(copies + 1e-9)
        plan.append((source, words, targets[source], whole))
        if copies > whole:
            to_draw[source] = targets[source] - whole * words
    factors = _factors(rows, to_draw) if to_draw else {}
    plan = spark.createDataFrame([(*p, factors.get(p[0], 0.0)) for p in plan], "of string, source_size long, target double, whole int, factor double")

    uniform = (F.shiftrightunsigned("hash", 11) + 0.5) / float(2**53)
    chance = F.least(F.lit(1.0), F.col("factor") * F.col("size"))
    # Odds over odds, as a number from 0 (certain) to 1 (never).
    odds = uniform * (1 - chance)
    ranked = (
        rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("rank", odds / (odds + (1 - uniform) * chance))
        .withColumn("range", F.floor(F.col("rank") * RANGES))
    )
    columns = ["doc_id", *carried, "size", "source_size", "target", "whole"]
    drawn = _placed(ranked, _stretches(ranked, to_draw), "left")
    tried = drawn.where("tried").select("of", "first", "rank", "hash", "left", *columns)
    filled = tried.groupBy("of", "first").applyInArrow(lambda docs: _try_in_turn(docs).select([*columns, "extra"]), tried.select(*columns).schema.add("extra", IntegerType()))
    others = drawn.where("tried is null or not tried").select(*columns, F.col("tried").isNotNull().cast("int").alias("extra"))
    copies = F.col("whole") + F.col("extra")
    return others.union(filled).select(*columns[:-1], copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The documents of the mix: each row as often as the mix takes it."""
    rows = numbered(docs)
    sized = rows.select(ROW, *(F.col(f"document.{c}") for c in ("doc_id", "text", "source")))
    copies = mix_sources(sized, carried=(ROW,), **how).where("copies > 0").select(ROW, "copies")
    taken = rows.join(copies, ROW)
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")
