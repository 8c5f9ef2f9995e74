"""Row filters written so Catalyst can push them to the scan."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_contains_any(df: DataFrame, column: str, needles: list[str]) -> DataFrame:
    """Rows whose ``column`` contains any needle, case-sensitively; NULL never matches.

    ``contains`` (rather than a LIKE pattern) keeps '%' and '_' in needles
    literal, and is pushed to parquet as a ``StringContains`` filter.
    """
    if not needles:
        return df.limit(0)
    cond = reduce(or_, [F.col(column).contains(n) for n in needles])
    return df.where(cond)


def filter_present(df: DataFrame, columns: list[str] | str, sentinels: list[str] = ("",)) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL or exactly a sentinel."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    cond = None
    for c in cols:
        keep = F.col(c).isNotNull() & ~F.col(c).isin(list(sentinels))
        cond = keep if cond is None else cond & keep
    return df.where(cond)
