"""Column expressions used across the cleaning, staging and warehouse layers.

All are built-in Spark SQL expressions, so they stay inside whole-stage codegen.
"""

from martsmith.functions.dates import date_key, month_start
from martsmith.functions.ids import hash_record_id
from martsmith.functions.numeric import ceil_div, round_ratio
from martsmith.functions.parse import (
    parse_bool_text,
    parse_date_text,
    parse_decimal_text,
    parse_digits_id,
    parse_int_text,
    parse_timestamp_text,
)
from martsmith.functions.text import (
    NA_TOKENS,
    na_to_null,
    prefixed_label,
    strip_whitespace,
    title_case,
    trim_to_null,
)

__all__ = [
    "NA_TOKENS",
    "ceil_div",
    "date_key",
    "hash_record_id",
    "month_start",
    "na_to_null",
    "parse_bool_text",
    "parse_date_text",
    "parse_decimal_text",
    "parse_digits_id",
    "parse_int_text",
    "parse_timestamp_text",
    "prefixed_label",
    "round_ratio",
    "strip_whitespace",
    "title_case",
    "trim_to_null",
]
