"""Connected components of links between rows, without gathering a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import written

#: Links in a file between two steps, about.
EDGES = 1_000_000


def _least_neighbours(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with the least of a's neighbours."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the edges (``a``, ``b``); the root is the component's least node.

    Alternates the large-star and small-star steps (Kiveris et al.), which
    hang neighbours onto ever smaller nodes until each component is a star.
    A hub's edges are spread over tasks; only its minimum is gathered.
    """
    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        state = found
        both = edges.union(edges.select("b", "a"))
        large = _least_neighbours(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        small = _least_neighbours(large.where("a != b").distinct())
        hung = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", "least"))
        edges = written(hung.where("a != b").distinct().coalesce(1 + found[0] // EDGES), "links")


def with_components(rows: DataFrame, edges: DataFrame, name: str) -> DataFrame:
    """Add ``component_id`` and ``kept`` to ``rows``, which have a number ``row`` and an id ``name``.

    The component's id is the smallest ``name`` it holds; one row of it is kept.
    """
    roots = component_roots(edges)
    placed = rows.join(roots, F.col("row") == F.col("node"), "left").withColumn("root", F.coalesce("root", "row")).drop("node")
    first = placed.groupBy("root").agg(F.min(F.struct(F.col(name).alias("id"), "row")).alias("first"))
    return placed.join(first, "root").withColumns({"component_id": F.col("first.id"), "kept": F.col("row") == F.col("first.row")}).drop("root", "first")
