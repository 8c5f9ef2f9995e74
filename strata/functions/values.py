"""Per-row value rules, all native Column expressions (no Python workers)."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_camel_words(name: Column | str) -> Column:
    """Insert a space before every non-initial capital A-Z, unless the text
    already holds a space, '-' or '_' (``PeriwinkleCushion`` -> ``Periwinkle Cushion``)."""
    n = _col(name)
    return F.when(n.rlike("[ _-]"), n).otherwise(F.regexp_replace(n, r"(?<!^)(?=[A-Z])", " "))


def yes_no(flag: Column | str) -> Column:
    """1 -> 'Yes', 0 -> 'No', anything else (other numbers, text, NULL) -> NULL."""
    f = _col(flag)
    num = f.try_cast("double")
    return F.when(num == 1, F.lit("Yes")).when(num == 0, F.lit("No")).otherwise(F.lit(None).cast("string"))


def row_sum(cols: list[Column | str], cast: str | None = None) -> Column:
    """Sum of the columns per row; NULL when any of them is NULL."""
    parts = [_col(c).cast(cast) if cast else _col(c) for c in cols]
    return reduce(add, parts)


def row_sum_ignore_nulls(cols: list[Column | str], cast: str | None = None) -> Column:
    """Sum of the columns per row, NULL counted as zero (so never NULL)."""
    parts = [F.coalesce(_col(c).cast(cast) if cast else _col(c), F.lit(0)) for c in cols]
    total = reduce(add, parts)
    return total.cast(cast) if cast else total


def blank_to_null(value: Column | str) -> Column:
    """Exactly '' becomes NULL; whitespace and other text are kept."""
    return F.nullif(_col(value), F.lit(""))


def composite_key(parts: list[Column | str], sep: str = "") -> Column:
    """Concatenate key parts; NULL when any part is NULL.

    With the default empty separator different parts can give equal keys
    (``'1','23'`` and ``'12','3'``); pass a separator to keep them apart.
    """
    cols = [_col(p) for p in parts]
    if sep:
        joined = []
        for i, c in enumerate(cols):
            if i:
                joined.append(F.lit(sep))
            joined.append(c)
        cols = joined
    return F.concat(*cols)


def surrogate_key() -> Column:
    """A random version-4 UUID per row, lower-case 8-4-4-4-12 hex."""
    return F.expr("uuid()")


def hashed_key(parts: list[Column | str]) -> Column:
    """Lower-case hex MD5 of the parts concatenated; NULL when any part is NULL."""
    return F.md5(F.concat(*[_col(p).cast("string") for p in parts]))
