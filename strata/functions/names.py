"""Name cleaning: column-safe labels and snake case.

The same rules apply to column names (plain Python strings, applied once per
frame with ``toDF``) and to values such as pivot labels (Column expressions
evaluated inside whole-stage codegen).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from names and labels: [ ] , ; { } ( ) = + ' . - ? tab newline.
DELETED_CHARS = "[],;{}()=+'.-?\t\n"
# Characters turned into an underscore: slash and space.
UNDERSCORED_CHARS = "/ "

_DELETE_TABLE = str.maketrans({c: None for c in DELETED_CHARS} | {c: "_" for c in UNDERSCORED_CHARS})

# Snake case: an underscore between a lower-case ASCII letter or digit and a
# following upper-case ASCII letter, then everything lower-cased.
SNAKE_PATTERN = r"([a-z0-9])([A-Z])"


def sanitize_name(name: str) -> str:
    """Delete unsafe characters and underscore slashes and spaces."""
    return name.translate(_DELETE_TABLE)


def snake_case_name(name: str) -> str:
    """``StdyPk`` -> ``stdy_pk``; ``HTTPServer`` -> ``httpserver``."""
    return re.sub(SNAKE_PATTERN, r"\1_\2", name).lower()


def sanitize_label(col: Column | str) -> Column:
    """Column form of :func:`sanitize_name`, for labels stored as values."""
    c = F.col(col) if isinstance(col, str) else col
    # translate() deletes matched characters that have no replacement.
    return F.translate(c, UNDERSCORED_CHARS + DELETED_CHARS, "__")


def snake_case_label(col: Column | str) -> Column:
    """Column form of :func:`snake_case_name`."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, SNAKE_PATTERN, "$1_$2"))


def positional_duplicates(names: list[str]) -> list[str]:
    """Append the 0-based position to every header that occurs more than once."""
    seen: dict[str, int] = {}
    for n in names:
        seen[n] = seen.get(n, 0) + 1
    return [f"{n}{i}" if seen[n] > 1 else n for i, n in enumerate(names)]


def check_unique(names: list[str], what: str = "column") -> None:
    """Raise when cleaning made two names equal (Spark resolves names case-insensitively)."""
    lowered = [n.lower() for n in names]
    dupes = sorted({n for n in names if lowered.count(n.lower()) > 1})
    if dupes:
        raise ValueError(f"{what} names collide after cleaning: {dupes}")
