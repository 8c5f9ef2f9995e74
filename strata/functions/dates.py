"""Date rules for landed files: load dates from file names, archive paths, and
parsing of date text written in several formats."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators in file names, and the token that counts as a load date:
# the first token of seven or more characters starting with "20".
FILE_NAME_SEPARATORS = "-._"
_LOAD_DATE_TOKEN = r"(?:^|[-._])(20[^-._]{5,})"

# Formats tried in order by parse_timestamp_any: ISO date-time, ISO date,
# day-month-abbreviation-year and month-first slash dates.
DEFAULT_TIMESTAMP_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd",
    "d-MMM-yyyy",
    "M/d/yyyy",
)

# Text format of high-water marks: calendar year and six fraction digits.
MARK_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Text before the last '/' ('' when there is none)."""
    p = _col(path)
    return F.when(F.instr(p, "/") > 0, F.regexp_extract(p, r"^(.*)/[^/]*$", 1)).otherwise(F.lit(""))


def filename_load_date(name: Column | str) -> Column:
    """Load date text of a file name.

    Spaces are deleted; a name without '-', '.' or '_' gives ''; otherwise the
    first token (split on those three) of at least seven characters starting
    with '20' is returned whole and unchecked, or '' if there is none.
    """
    squeezed = F.replace(_col(name), F.lit(" "), F.lit(""))
    token = F.regexp_extract(squeezed, _LOAD_DATE_TOKEN, 1)
    return F.when(squeezed.isNull(), F.lit(None).cast("string")).when(
        squeezed.rlike("[-._]"), token
    ).otherwise(F.lit(""))


def archive_name(name: Column | str, run_date: _dt.date | None) -> Column:
    """File name after archiving: ``<before first dot>_<yyyyMMdd>.<after last dot>``.

    With ``run_date`` None the name is kept. A name without a dot just gets the
    date suffix.
    """
    n = _col(name)
    if run_date is None:
        return n
    suffix = "_" + run_date.strftime("%Y%m%d")
    stem = F.substring_index(n, ".", 1)
    ext = F.substring_index(n, ".", -1)
    return F.when(F.instr(n, ".") > 0, F.concat(stem, F.lit(suffix + "."), ext)).otherwise(
        F.concat(n, F.lit(suffix))
    )


def archive_folder(folder: Column | str, run_date: _dt.date) -> Column:
    """Map the ``unprocessed`` folder to ``processed/yyyy/MM/dd``."""
    return F.replace(_col(folder), F.lit("unprocessed"), F.lit("processed/" + run_date.strftime("%Y/%m/%d")))


def parse_timestamp_any(text: Column | str, formats: tuple[str, ...] = DEFAULT_TIMESTAMP_FORMATS) -> Column:
    """First successful parse of ``text`` among ``formats``; NULL if none fits.

    Month abbreviations match in any case. Parsing happens in the session time
    zone, which the jobs keep at UTC, so values come out as written.
    """
    t = _col(text)
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(fmt)) for fmt in formats])


def parse_iso_instant(text: Column | str) -> Column:
    """Read ISO-8601 instants written with 'T' or a space, optional fraction and
    an optional 'Z' as UTC timestamps; '' and unreadable text give NULL."""
    t = F.regexp_replace(F.trim(_col(text)), r"Z$", "")
    t = F.regexp_replace(t, "T", " ")
    t = F.regexp_replace(t, r"(\.\d{6})\d+$", "$1")  # timestamps hold microseconds
    return F.when(t == "", F.lit(None).cast("timestamp")).otherwise(
        F.coalesce(
            F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]")),
        )
    )


def format_mark(ts: Column | str) -> Column:
    """Timestamp as high-water-mark text ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    return F.date_format(_col(ts), MARK_FORMAT)


def decode_uri_path(uri: Column | str) -> Column:
    """Percent-decode a file URI from ``_metadata`` (a literal '+' stays '+')."""
    return F.url_decode(F.replace(_col(uri), F.lit("+"), F.lit("%2B")))
