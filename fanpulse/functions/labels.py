"""Display labels, percentages and totals for reports."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    get,
    lit,
    regexp_extract_all,
    replace,
    try_divide,
    upper,
)

# The client application arrives as an HTML anchor. Extract its text, with a fallback label for null sources.
ANCHOR_TEXT_PATTERN = r">([^\n]*?)</a>"
UNKNOWN_SOURCE = "Unknown"


def source_label(source: Column | str) -> Column:
    """Extract the client name from the first anchor's text (even if empty), falling back to the raw value."""
    anchor_text = get(regexp_extract_all(source, lit(ANCHOR_TEXT_PATTERN), 1), 0)
    return coalesce(anchor_text, source, lit(UNKNOWN_SOURCE))


def language_label(lang: Column | str) -> Column:
    """Uppercase a language code for display."""
    return upper(lang)


def number_label(number: Column | str, kind: Literal["count", "percent"]) -> Column:
    """Format a count as `1,234` or a percentage as `12.3%`, rounding half to even."""
    if kind == "count":
        return format_number(number, 0)
    if kind == "percent":
        return concat(replace(format_number(number, 1), lit(",")), lit("%"))
    raise ValueError(f"kind must be 'count' or 'percent', not {kind!r}")


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as an unrounded percentage, or null if `denominator` is 0."""
    return try_divide(numerator, denominator) * 100


def total(values: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))
