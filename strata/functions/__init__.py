"""Column-level rules: names, dates, values and their SQL registrations."""

from strata.functions.dates import (
    archive_folder,
    archive_name,
    base_name,
    filename_load_date,
    format_mark,
    parent_folder,
    parse_iso_instant,
    parse_timestamp_any,
)
from strata.functions.names import (
    sanitize_label,
    sanitize_name,
    snake_case_label,
    snake_case_name,
)
from strata.functions.sql import register_sql_functions
from strata.functions.values import (
    blank_to_null,
    composite_key,
    hashed_key,
    row_sum,
    row_sum_ignore_nulls,
    split_camel_words,
    surrogate_key,
    yes_no,
)

__all__ = [
    "archive_folder", "archive_name", "base_name",
    "format_mark", "hashed_key", "parent_folder", "parse_iso_instant",
    "register_sql_functions",
    "sanitize_label", "sanitize_name", "snake_case_label", "snake_case_name",
    
]
