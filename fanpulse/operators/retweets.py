"""Retweet graph and spread metrics. Unless noted, tweets are deduplicated to the latest delivery per ID."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    unix_seconds,
    when,
)

from fanpulse.functions.times import SECONDS_PER_HOUR, period_number, seconds_between
from fanpulse.operators.bursts import time_span_aggs
from fanpulse.operators.figures import kpi_agg
from fanpulse.operators.ranking import exact_median
from fanpulse.operators.selection import filter_not_null, is_retweet, latest_tweets
from fanpulse.operators.skew import SkewedKeys, skew_join


def _tweets(stored_tweets: DataFrame) -> DataFrame:
    return latest_tweets(stored_tweets, "user_handle", "created_ts", "is_retweet_id")


def build_retweet_links(stored_tweets: DataFrame) -> DataFrame:
    """Return `retweeter`, `author` and `created_ts` per retweet of a stored tweet, excluding self-retweets and null users."""
    tweets = filter_not_null(_tweets(stored_tweets), "user_handle")
    retweets = tweets.filter(is_retweet()).withColumnRenamed("user_handle", "retweeter")
    authors = tweets.select(
        col("tweet_id").alias("is_retweet_id"), col("user_handle").alias("author")
    )
    skewed_keys = SkewedKeys(stored_tweets.filter(is_retweet()), ["is_retweet_id"])
    links = skew_join(retweets, authors, ["is_retweet_id"], heavy=skewed_keys)
    return links.filter(col("retweeter") != col("author")).select(
        "retweeter", "author", "created_ts"
    )


def build_retweet_edges(stored_tweets: DataFrame) -> DataFrame:
    """Build retweeter-to-author edges with their retweet count, first timestamp and whether they are mutual."""
    user_pair_window = Window.partitionBy(
        least("retweeter", "author"), greatest("retweeter", "author")
    )
    return (
        build_retweet_links(stored_tweets)
        .groupBy("retweeter", "author")
        .agg(count("*").alias("retweets"), F.min("created_ts").alias("first_ts"))
        .withColumn("is_mutual", count("*").over(user_pair_window) == 2)
    )


def retweet_spread(stored_tweets: DataFrame) -> DataFrame:
    """Compute direct retweet and user counts, time span and median delay per retweeted ID, whether stored or not."""
    tweets = _tweets(stored_tweets).withColumn("second", unix_seconds("created_ts"))
    retweets = tweets.filter(is_retweet()).withColumnRenamed(
        "is_retweet_id", "original_id"
    )
    originals = tweets.select(
        col("tweet_id").alias("original_id"),
        lit(True).alias("is_stored"),
        col("user_handle").alias("author"),
        col("second").alias("posted"),
    )
    # Median delay is the median retweet time minus the original's, which avoids joining each retweet to its original.
    return (
        retweets.groupBy("original_id")
        .agg(count("*").alias("retweets"), kpi_agg("users"), *time_span_aggs())
        .join(exact_median(retweets, "original_id", "second"), "original_id", "left")
        .join(originals, "original_id", "left")
        .fillna({"is_stored": False})
        .withColumn("median_delay", col("median") - col("posted"))
        .select(
            "original_id",
            "is_stored",
            "author",
            "retweets",
            "users",
            "first_ts",
            "last_ts",
            "median_delay",
        )
    )


def extract_retweet_events(tweets: DataFrame) -> DataFrame:
    """Extract distinct post and retweet events from all deliveries, keyed by `original_id`."""
    return (
        filter_not_null(tweets, "tweet_id", "created_ts")
        .select(
            coalesce("is_retweet_id", "tweet_id").alias("original_id"),
            when(is_retweet(), col("tweet_id")).alias("retweet_id"),
            when(is_retweet(), col("user_handle")).alias("user_handle"),
            "created_ts",
        )
        .distinct()
    )


def join_early_retweets(
    new_events: DataFrame,
    existing_events: DataFrame | None = None,
    within_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Return the retweets in `extract_retweet_events` output posted at most `within_seconds` after their original.

    `existing_events` can match new events, but matches between two existing events are not necessarily re-emitted.

    Duplicate deliveries of an original may have different timestamps, and any of them can match. With time buckets
    of `within_seconds`, a retweet only needs comparing with the first post in its bucket and the last post in the
    previous bucket, so it joins to at most one row regardless of the number of post events.
    """
    events = new_events.withColumn("is_new", lit(True))
    if existing_events is not None:
        events = existing_events.withColumn("is_new", lit(False)).unionByName(events)
    events = events.withColumn("slot", period_number("created_ts", within_seconds))
    bucket_offset = col("ahead")
    event_time = col("created_ts")
    post_times = (
        events.filter(col("retweet_id").isNull())
        .withColumn("ahead", explode(array(lit(0), lit(1))))
        .groupBy("original_id", (col("slot") + bucket_offset).alias("slot"))
        .agg(
            F.min(when(bucket_offset == 0, event_time)).alias("first_here"),
            F.max(when(bucket_offset == 1, event_time)).alias("last_before"),
            bool_or("is_new").alias("has_new_posting"),
        )
    )
    return (
        skew_join(
            filter_not_null(events, "retweet_id"), post_times, ["original_id", "slot"]
        )
        .filter(col("is_new") | col("has_new_posting"))
        .filter(
            (col("first_here") <= event_time)
            | (seconds_between("last_before", event_time) <= within_seconds)
        )
        .select(*new_events.columns)
    )


def count_early_retweets(matched_retweets: DataFrame) -> DataFrame:
    """Aggregate `join_early_retweets` output per original: distinct retweets and users, and the first retweet time."""
    retweet_count = count_distinct("retweet_id").alias("retweets")
    first_retweet_ts = F.min("created_ts").alias("first_retweet_ts")
    return matched_retweets.groupBy("original_id").agg(
        retweet_count, kpi_agg("users"), first_retweet_ts
    )


def early_retweets(
    events: DataFrame, within_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Summarize the retweets posted at most `within_seconds` after each original in `extract_retweet_events` output."""
    return count_early_retweets(
        join_early_retweets(events, within_seconds=within_seconds)
    )
