"""Top-k, ranks, running aggregates and medians that avoid sorting a whole table or group in a single task.

Rows are split into buckets that follow the sort order. Each bucket is processed independently, and a summary
table with one row per bucket supplies the totals of the preceding buckets.
"""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lit,
    log1p,
    shiftright,
    signum,
    spark_partition_id,
    struct,
)

from fanpulse.operators.skew import (
    PIECES_PER_PARTITION,
    get_shuffle_partitions,
    skew_join,
)
from fanpulse.scratch import materialize

BUCKET_COLUMN = "_slice"
# Bucket boundaries are quantiles of a sample. These two constants limit the sample size.
MAX_QUANTILE_BUCKETS = 8_192
SAMPLED_ROWS_PER_BUCKET = 100
SortOrder = Sequence[Column | str]


def top_k(counts: DataFrame, key: str, k: int) -> DataFrame:
    """Return the top `k` rows in descending order of `n`, breaking ties by `key` in code point order."""
    return counts.orderBy(desc("n"), key).limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top `k` rows per group with their `place`. Each map task shuffles at most `k` rows per group."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = df.withColumn("place", row_number).filter(col("place") <= k)
    return top_rows.withColumn("place", col("place").cast("long"))


def bucket_by_quantiles(
    df: DataFrame, column: str, slices: int | None = None
) -> DataFrame:
    """Add `BUCKET_COLUMN`, splitting a non-null numeric column into similarly sized buckets without a shuffle."""
    slices = slices or min(
        get_shuffle_partitions(df) * PIECES_PER_PARTITION, MAX_QUANTILE_BUCKETS
    )
    fraction = min(slices * SAMPLED_ROWS_PER_BUCKET / max(df.count(), 1), 1.0)
    sample = df.select(column).sample(fraction, seed=0)
    boundaries = sample.approxQuantile(
        column, [i / slices for i in range(slices)], 0.25 / slices
    )
    splits = [-math.inf, *sorted(set(boundaries) or {0.0}), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=column, outputCol=BUCKET_COLUMN
    ).transform(df)
    return bucketed_df.withColumn(BUCKET_COLUMN, col(BUCKET_COLUMN).cast("int"))


def bucket_by_range(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add `BUCKET_COLUMN`, range partitioning on any sort order into similarly sized buckets."""
    # Range boundaries come from a random sample, so materialize the result to keep buckets stable across reads.
    return materialize(
        df.repartitionByRange(*order).withColumn(BUCKET_COLUMN, spark_partition_id())
    )


def with_running_agg(
    bucketed_df: DataFrame,
    order: SortOrder,
    keys: Sequence[str] = (),
    combine: Literal["sum", "max"] = "sum",
    **values: Column,
) -> DataFrame:
    """Add each value's running sum or maximum within its group, including the current row.

    `BUCKET_COLUMN` must be non-decreasing when sorted by `order`, and `keys` must not be null.
    """
    agg_func = F.sum if combine == "sum" else F.max
    prior_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy(BUCKET_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_window = (
        Window.partitionBy(*keys, BUCKET_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_running_agg(name: str) -> Column:
        bucket_agg = agg_func(values[name]).over(bucket_window)
        prior_agg = col("_carried").getField(name)
        return (
            bucket_agg + coalesce(prior_agg, lit(0))
            if combine == "sum"
            else greatest(bucket_agg, prior_agg)
        )

    bucket_totals = bucketed_df.groupBy(*keys, BUCKET_COLUMN).agg(
        *(agg_func(value).alias(name) for name, value in values.items())
    )
    prior_aggs = struct(
        *(agg_func(name).over(prior_buckets_window).alias(name) for name in values)
    )
    joined_df = bucketed_df.join(
        bucket_totals.select(*keys, BUCKET_COLUMN, prior_aggs.alias("_carried")),
        [*keys, BUCKET_COLUMN],
    )
    return joined_df.withColumns(
        {name: build_running_agg(name) for name in values}
    ).drop(BUCKET_COLUMN, "_carried")


def with_row_number(
    df: DataFrame, order: SortOrder, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as `place`, globally or per group. `order` must not produce ties."""
    return with_running_agg(
        bucket_by_range(df, [*keys, *order]), order, keys, place=lit(1)
    )


def with_rank(df: DataFrame, score_col: str) -> DataFrame:
    """Add the rank as `place`: 1 plus the number of rows with a higher score. Scores must be non-null integers."""
    df = materialize(df)
    # Counts are long-tailed, so log-scale buckets distribute their distinct values evenly.
    magnitude = floor(
        signum(score_col) * log1p(F.abs(col(score_col).cast("double"))) * 16
    )
    score_counts = (
        df.groupBy(score_col)
        .agg(count("*").alias("equals"))
        .withColumn(BUCKET_COLUMN, -magnitude)
    )
    cumulative_counts = with_running_agg(
        score_counts, [desc(score_col)], at_least=col("equals")
    )
    ranks = cumulative_counts.select(
        score_col, (col("at_least") - col("equals") + 1).alias("place")
    )
    return skew_join(df, ranks, [score_col]).select(*df.columns, "place")


def exact_median(
    df: DataFrame, key: str, value_col: str, bucket_bits: int = 12
) -> DataFrame:
    """Compute the exact `median` of an integer column per key, averaging the two middle values for even counts.

    Values are first counted in buckets of width `2 ** bucket_bits`. Only the one or two buckets containing
    the middle values are then sorted.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(key, value_col)
        .agg(count("*").alias("n"))
    )
    value_counts = value_counts.withColumn(
        BUCKET_COLUMN, shiftright(value_col, bucket_bits)
    )

    def contains_midpoint(offset: Column, n: Column) -> Column:
        return (2 * offset <= col("all")) & (2 * (offset + n) >= col("all"))

    key_window = Window.partitionBy(key)
    bucket_counts = value_counts.groupBy(key, BUCKET_COLUMN).agg(
        F.sum("n").alias("in_slice")
    )
    median_buckets = bucket_counts.withColumns(
        {
            "all": F.sum("in_slice").over(key_window),
            "before": F.sum("in_slice").over(key_window.orderBy(BUCKET_COLUMN))
            - col("in_slice"),
        }
    ).filter(contains_midpoint(col("before"), col("in_slice")))

    value_offset = (
        col("before")
        + F.sum("n").over(Window.partitionBy(key, BUCKET_COLUMN).orderBy(value_col))
        - col("n")
    )
    return (
        value_counts.join(median_buckets, [key, BUCKET_COLUMN])
        .withColumn("before", value_offset)
        .filter(contains_midpoint(col("before"), col("n")))
        .groupBy(key)
        .agg(avg(value_col).alias("median"))
    )
