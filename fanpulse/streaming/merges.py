"""Live tables of tweets, sessions, key metrics and early retweets.

Arbitrarily late data is included, so no watermark could ever finalize a key. Each batch is reduced to partial
aggregates that are merged into a `LiveTable`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    current_timestamp,
    explode,
    lit,
    stack,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from fanpulse.functions.labels import total
from fanpulse.functions.times import (
    SECONDS_PER_HOUR,
    format_utc_date,
    period_number,
    period_start,
)
from fanpulse.operators.bursts import (
    SESSION_GAP_SECONDS,
    merge_sessions,
    build_partial_sessions,
)
from fanpulse.operators.retweets import (
    count_early_retweets,
    join_early_retweets,
    extract_retweet_events,
)
from fanpulse.operators.selection import filter_not_null, is_retweet
from fanpulse.operators.skew import skew_join
from fanpulse.plans.summaries import daily_rollup
from fanpulse.scratch import cached
from fanpulse.sources.table import (
    LoadId,
    Table,
    partition_by_day,
    partition_by_id_range,
)
from fanpulse.streaming.live_table import LiveTable
from fanpulse.streaming.runner import start_foreach_batch

LATEST_COLUMNS = ("user_handle", "created_ts", "retweet_count", "favorite_count")
LATEST_TWEET_SCHEMA = """
    tweet_id string, deliveries bigint, first_store_id bigint, last_store_id bigint,
    user_handle string, created_ts timestamp, retweet_count bigint, favorite_count bigint
"""
SESSION_SCHEMA = "user_handle string, first_ts timestamp, last_ts timestamp, tweets bigint, retweet_rows bigint"
RETWEET_EVENT_SCHEMA = (
    "original_id string, retweet_id string, user_handle string, created_ts timestamp"
)
EARLY_RETWEETS_SCHEMA = (
    "original_id string, retweets bigint, users bigint, first_retweet_ts timestamp"
)
KEY_METRICS = ("tweets", "originals", "users", "locations", "retweets")
KEY_METRICS_SCHEMA = f"date_only string, lang string, {', '.join(f'{name} bigint' for name in KEY_METRICS)}"


def open_latest_tweets(spark: SparkSession, path: str) -> LiveTable:
    """Open the deduplicated tweets table, with each tweet's delivery count and latest engagement counts."""

    def deduplicate_tweets(df: DataFrame) -> DataFrame:
        merged_df = df.groupBy("tweet_id").agg(
            F.sum("deliveries").alias("deliveries"),
            F.min("first_store_id").alias("first_store_id"),
            F.max(struct("last_store_id", *LATEST_COLUMNS)).alias("latest"),
        )
        return merged_df.select("tweet_id", "deliveries", "first_store_id", "latest.*")

    return LiveTable(
        Table(spark, path, LATEST_TWEET_SCHEMA, partition_by_id_range("tweet_id")),
        deduplicate_tweets,
    )


def stream_latest_tweets(
    tweets: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the `open_latest_tweets` table, upserting each batch by `tweet_id`."""
    table = open_latest_tweets(tweets.sparkSession, path)
    deliveries = filter_not_null(tweets, "tweet_id").select(
        "tweet_id",
        lit(1).alias("deliveries"),
        col("store_id").alias("first_store_id"),
        col("store_id").alias("last_store_id"),
        *LATEST_COLUMNS,
    )
    return start_foreach_batch(deliveries, table.merge, path, every)


def open_user_sessions(
    spark: SparkSession, path: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> LiveTable:
    """Open the table with one row per user session. `gap_seconds` must be at least the value used by the writer."""
    partial_sessions_table = Table(
        spark, path, SESSION_SCHEMA, partition_by_day(format_utc_date("last_ts"))
    )
    return LiveTable(
        partial_sessions_table, partial(merge_sessions, gap_seconds=gap_seconds)
    )


def stream_user_sessions(
    tweets: DataFrame,
    path: str,
    every: str | None = None,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain the `open_user_sessions` table. A late row may extend a session or merge two sessions."""
    table = open_user_sessions(tweets.sparkSession, path, gap_seconds)
    activity = tweets.select("user_handle", "created_ts", "is_retweet_id")
    return start_foreach_batch(
        activity,
        lambda batch_df, load_id: table.merge(
            build_partial_sessions(batch_df, gap_seconds), load_id
        ),
        path,
        every,
    )


def open_dashboard_counts(spark: SparkSession, path: str) -> LiveTable:
    """Open the table of key dashboard metrics per day and language."""

    def sum_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy("date_only", "lang").agg(
            *(total(name).alias(name) for name in KEY_METRICS)
        )

    return LiveTable(Table(spark, path, KEY_METRICS_SCHEMA), sum_metrics)


def stream_dashboard_counts(
    tweets: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the `open_dashboard_counts` table.

    The state store tracks distinct users and locations per day and language, and only new ones increment the counts.
    Deduplication uses an aggregation, which unlike `dropDuplicates` combines a hot key's rows before the shuffle.
    """
    group_keys = ["date_only", "lang"]
    dated_tweets = filter_not_null(tweets, "date_only")
    stacked_values = stack(
        lit(2), lit(1), "user_handle", lit(0), "user_location"
    ).alias("users", "value")
    # In a streaming query, `current_timestamp` is the batch timestamp, which stays the same on replay.
    occurrences = filter_not_null(
        dated_tweets.select(
            *group_keys, stacked_values, current_timestamp().alias("batch")
        ),
        "value",
    )
    distinct_increments = (
        occurrences.groupBy(*group_keys, "users", "value")
        .agg((F.min("batch") == F.max("batch")).alias("is_new"))
        .filter("is_new")
        .select(*group_keys, "users", (1 - col("users")).alias("locations"))
    )
    tweet_increments = dated_tweets.select(
        *group_keys, lit(1), (~is_retweet()).cast("int"), "retweet_count"
    )
    increments = tweet_increments.toDF(
        *group_keys, "tweets", "originals", "retweets"
    ).unionByName(distinct_increments, allowMissingColumns=True)
    return start_foreach_batch(
        increments,
        open_dashboard_counts(tweets.sparkSession, path).merge_stateful,
        path,
        every,
    )


def stream_daily_rollup(
    tweets: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the `daily_rollup` summary."""
    rollup_input = tweets.select(
        "date_only",
        "lang",
        "user_handle",
        "is_retweet_id",
        "retweet_count",
        "favorite_count",
    )
    return start_foreach_batch(
        rollup_input, daily_rollup(tweets.sparkSession, path).refresh, path, every
    )


def open_early_retweets(spark: SparkSession, path: str) -> LiveTable:
    """Open the table with one row per original tweet that was retweeted within its first hour."""

    def get_latest_counts(df: DataFrame) -> DataFrame:
        max_counts = (F.max(name).alias(name) for name in ("retweets", "users"))
        return df.groupBy("original_id").agg(
            *max_counts, F.min("first_retweet_ts").alias("first_retweet_ts")
        )

    return LiveTable(
        Table(
            spark, f"{path}/result", EARLY_RETWEETS_SCHEMA, spread_by=["original_id"]
        ),
        get_latest_counts,
    )


def stream_early_retweets(
    tweets: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the `open_early_retweets` table. Originals and retweets may arrive out of order.

    Both sides of the join are buffered in an events table. Each batch reads only events with a matching `original_id`,
    from files within an hour of its rows, and recomputes counts only for originals with new matches.
    """
    spark = tweets.sparkSession
    result_table = open_early_retweets(spark, path)
    day_partition = partition_by_day(
        format_utc_date(period_start(col("hour"), SECONDS_PER_HOUR))
    )
    events_table = Table(
        spark, f"{path}/events", f"{RETWEET_EVENT_SCHEMA}, hour bigint", day_partition
    )
    pairs_table = Table(
        spark,
        f"{path}/pairs",
        RETWEET_EVENT_SCHEMA,
        partition_by_id_range("original_id"),
    )

    def read_matching_rows(table: Table, df: DataFrame, range_column: str) -> DataFrame:
        """Semi-join the table with `df` on `original_id`. A min/max filter on `range_column` enables data skipping."""
        partitions, min_value, max_value = df.agg(
            collect_set(table.partition), F.min(range_column), F.max(range_column)
        ).first()
        candidates = table.read(partitions).filter(
            col(range_column).between(lit(min_value), lit(max_value))
        )
        return skew_join(
            candidates,
            df.select("original_id").distinct(),
            ["original_id"],
            "left_semi",
        )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(
            extract_retweet_events(batch_df).withColumn(
                "hour", period_number("created_ts", SECONDS_PER_HOUR)
            )
        ) as new_events:
            hour_bounds = new_events.withColumn(
                "hour", explode(array(col("hour") - 1, col("hour") + 1))
            )
            with cached(
                join_early_retweets(
                    new_events, read_matching_rows(events_table, hour_bounds, "hour")
                )
            ) as new_pairs:
                pairs_table.append(new_pairs, load_id)
                result_table.merge(
                    count_early_retweets(
                        read_matching_rows(pairs_table, new_pairs, "original_id")
                    ),
                    load_id,
                )
            events_table.append(new_events, load_id)
        pairs_table.compact()
        events_table.compact()

    return start_foreach_batch(
        tweets.select("tweet_id", "is_retweet_id", "user_handle", "created_ts"),
        process_batch,
        path,
        every,
    )
