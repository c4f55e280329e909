"""Data quality checks for the feed before a load and for tables after it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    length,
    lit,
    min_by,
    regexp_substr,
    row_number,
    size,
    struct,
    unix_seconds,
    when,
)

from fanpulse.functions.labels import total
from fanpulse.functions.times import seconds_between
from fanpulse.operators.cleaning import (
    FEED_COLUMNS,
    file_sort_keys,
    flatten_tweets,
    filter_input_lines,
    parse_lines,
)
from fanpulse.operators.figures import align_counts
from fanpulse.operators.ranking import (
    BUCKET_COLUMN,
    bucket_by_quantiles,
    bucket_by_range,
    with_row_number,
    with_running_agg,
)
from fanpulse.operators.selection import filter_not_null
from fanpulse.schemas import NUMBER
from fanpulse.scratch import materialize

# Maximum number of files in a capped load.
MAX_INPUT_FILES = 2_285
EPOCH_MILLIS_PATTERN = r"^[0-9]{1,18}\z"


def count_lines_per_file(lines: DataFrame) -> DataFrame:
    """Count lines per input file, including blank and malformed lines."""
    return (
        filter_input_lines(lines)
        .groupBy("file_name")
        .agg(count("*").alias("line_count"))
    )


def build_input_manifest(
    lines: DataFrame, max_files: int = MAX_INPUT_FILES
) -> DataFrame:
    """Number input files in capture order and flag those included in a load capped at `max_files`."""
    numbered_files = with_row_number(count_lines_per_file(lines), file_sort_keys())
    return numbered_files.select(
        "file_name",
        "place",
        "line_count",
        (col("place") <= max_files).alias("within_cap"),
    )


def renumber_in_load_order(lines: DataFrame) -> DataFrame:
    """Reassign line IDs from 1 in folder load order: by file, then by position within the file."""
    files = build_input_manifest(lines).select(
        "file_name", col("place").alias("file_place")
    )
    bucketed_lines = (
        bucket_by_quantiles(filter_input_lines(lines), "line_id")
        .fillna({BUCKET_COLUMN: -1})
        .withColumnRenamed(BUCKET_COLUMN, "piece")
    )
    bucket_key = ["file_name", "piece"]
    order = ["file_place", "piece"]
    # Compute bucket offsets from row counts alone, so the lines themselves are shuffled only once.
    bucket_sizes = materialize(
        bucketed_lines.groupBy(*bucket_key).count().join(files, "file_name")
    )
    end_offsets = with_running_agg(
        bucket_by_range(bucket_sizes, order), order, end=col("count")
    )
    start_offsets = end_offsets.select(
        *bucket_key, (col("end") - col("count")).alias("start")
    )
    line_id = col("start") + row_number().over(
        Window.partitionBy(*bucket_key).orderBy("line_id")
    )
    return materialize(
        bucketed_lines.join(start_offsets, bucket_key).select(
            line_id.alias("line_id"), "file_name", "raw_line"
        )
    )


def compute_file_field_coverage(lines: DataFrame) -> DataFrame:
    """List the tweet columns that are never populated in each input file, which can indicate schema drift."""
    fields = flatten_tweets(
        parse_lines(filter_input_lines(lines)), keep=["file_name", "is_object"]
    )
    fields = fields.withColumn("hashtags", array_max("hashtags"))
    missing_fields = array_compact(
        array(*(when(count(name) == 0, name) for name in sorted(FEED_COLUMNS)))
    )
    return (
        fields.groupBy("file_name")
        .agg(
            count_if("is_object").alias("objects"),
            missing_fields.alias("missing_fields"),
        )
        .withColumn("is_complete", size("missing_fields") == 0)
    )


def store_quality_by_day(
    stored_tweets: DataFrame, late_seconds: int = 600
) -> DataFrame:
    """Count missing IDs and authors, duplicate deliveries, timestamp mismatches and late arrivals per day."""
    epoch_millis = regexp_substr("timestamp_ms", lit(EPOCH_MILLIS_PATTERN)).cast("long")
    row_checks = stored_tweets.groupBy("date_only").agg(
        count("*").alias("row_count"),
        count_if(col("tweet_id").isNull()).alias("no_id"),
        count_if(col("user_handle").isNull()).alias("no_user"),
        count_if(floor(epoch_millis / 1000) != unix_seconds("created_ts")).alias(
            "clock_conflicts"
        ),
    )
    first_deliveries = (
        filter_not_null(stored_tweets, "tweet_id")
        .groupBy("tweet_id")
        .agg(min_by("date_only", "store_id").alias("date_only"))
        .groupBy("date_only")
        .agg(count("*").alias("firsts"))
    )
    arrivals = bucket_by_quantiles(
        filter_not_null(stored_tweets, "created_ts"), "store_id"
    )
    late_counts = (
        with_running_agg(
            arrivals, ["store_id"], combine="max", newest=col("created_ts")
        )
        .groupBy("date_only")
        .agg(
            count_if(seconds_between("created_ts", "newest") > late_seconds).alias(
                "late_rows"
            )
        )
    )
    duplicate_count = col("row_count") - col("no_id") - col("firsts")
    return align_counts(
        ["date_only"], row_checks, first_deliveries, late_counts
    ).select(
        "date_only",
        "row_count",
        "no_id",
        "no_user",
        duplicate_count.alias("repeats"),
        "clock_conflicts",
        "late_rows",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and distinct counts, and the `total` of its string lengths or numeric values."""
    column_structs = [
        struct(
            lit(field.name).alias("column_name"),
            col(field.name).cast("string").alias("value"),
            (
                col(field.name)
                if field.dataType == NUMBER
                else length(field.name).cast(NUMBER)
            ).alias("amount"),
        )
        for field in df.schema
    ]
    value_counts = (
        df.select(inline(array(*column_structs)))
        .groupBy("column_name", "value", "amount")
        .count()
    )
    # Union in the column names so that every column appears in the profile even if the table is empty.
    column_names = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    return (
        value_counts.unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total("count").alias("row_count"),
            total(when(col("value").isNull(), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
            total(col("amount") * col("count")).alias("total"),
        )
    )
