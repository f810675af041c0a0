"""Column-level helpers: every function here returns a Spark Column or a
DataFrame built from built-in expressions, so it stays inside whole-stage
code generation."""

from feedlake.functions.columns import (
    cast_columns,
    date_key,
    empty_to_null,
    fill_zero,
    listing_status,
    one_line_json,
    row_total,
    stamp_calendar,
)

__all__ = [
    "cast_columns",
    "date_key",
    "empty_to_null",
    "fill_zero",
    "listing_status",
    "one_line_json",
    "row_total",
    "stamp_calendar",
]
