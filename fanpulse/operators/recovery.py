"""Recover tweets missing from the capture using the copies embedded in their retweets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, stack, struct

from fanpulse.functions.times import parse_created_at
from fanpulse.operators.cleaning import (
    extract_deleted_ids,
    filter_input_lines,
    filter_ingest_languages,
    parse_lines,
    drop_null_text,
)
from fanpulse.operators.selection import filter_not_null
from fanpulse.schemas import RAW_RETWEET


def recover_originals(lines: DataFrame, stored_tweets: DataFrame) -> DataFrame:
    """Recover retweeted originals, excluding those already stored, present in the feed or reported as deleted.

    Author, text and retweet count come from the last captured copy. `copies` counts the retweets that pass the load
    filters, and `first_seen_ts` is the timestamp of the earliest. Copies and exclusions share a single aggregation,
    so the lines are parsed once and copies of a viral tweet are partially aggregated before the shuffle.
    """
    feed_tweets = filter_ingest_languages(
        drop_null_text(parse_lines(filter_input_lines(lines), RAW_RETWEET))
    )
    original = col("retweeted_status")
    embedded_copy = struct(
        "line_id",
        original["user"]["screen_name"].alias("user_handle"),
        original["text"].alias("text"),
        original["retweet_count"].alias("retweet_count"),
        parse_created_at("created_at").alias("created_ts"),
    )
    tweet_refs = feed_tweets.select(
        stack(lit(2), original["id_str"], embedded_copy, "id_str", lit(None)).alias(
            "tweet_id", "copy"
        )
    )
    excluded_ids = stored_tweets.select("tweet_id").union(extract_deleted_ids(lines))
    return (
        filter_not_null(
            tweet_refs.unionByName(excluded_ids, allowMissingColumns=True), "tweet_id"
        )
        .groupBy("tweet_id")
        .agg(
            max_by("copy", "copy.line_id").alias("last"),
            count("copy").alias("copies"),
            count("*").alias("mentions"),
            F.min("copy.created_ts").alias("first_seen_ts"),
        )
        .filter(col("copies") == col("mentions"))
        .select(
            "tweet_id",
            "last.user_handle",
            "last.text",
            "last.retweet_count",
            "copies",
            "first_seen_ts",
        )
    )
