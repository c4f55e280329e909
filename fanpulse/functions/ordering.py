"""Sort keys and tie-breakers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    lower,
    ltrim,
    negative,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    struct,
    transform,
)


def numeric_sort_key(digits: Column) -> Column:
    """Build a numeric sort key for ASCII digit strings of any length. An empty string sorts as zero."""
    significant = ltrim(digits, lit("0"))
    return struct(length(significant).alias("width"), significant.alias("digits"))


def natural_sort_key(name: Column | str) -> Column:
    """Build a case-insensitive natural sort key: `p1`, `P2`, `p10`."""

    def segment_key(segment: Column) -> Column:
        digits = regexp_extract(segment, r"[0-9]+", 0)
        return struct(
            lower(rtrim(segment, lit("0123456789"))).alias("text"),
            (digits != "").alias("goes_on"),
            numeric_sort_key(digits).alias("number"),
        )

    return transform(regexp_extract_all(name, lit(r"[^0-9]*[0-9]*"), 0), segment_key)


def nulls_last_fields(column: str) -> list[Column]:
    """Return struct fields that sort nulls last where null ordering cannot be specified, as in `sort_array`."""
    return [col(column).isNull().alias(f"no_{column}"), col(column)]


def top_label_by_score(label: str, score: Column | str) -> Column:
    """Aggregate to the label with the highest score, breaking ties by ascending code point order."""
    return F.min(struct(negative(score).alias("deficit"), label)).getField(label)
