"""Author analytics: summaries, most retweeted tweets, impact, retention and profile history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    desc_nulls_last,
    explode,
    flatten,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from fanpulse.functions.labels import (
    language_label,
    number_label,
    percent,
    source_label,
    total,
)
from fanpulse.functions.ordering import top_label_by_score
from fanpulse.functions.times import utc_date
from fanpulse.operators.cleaning import parse_tweets
from fanpulse.operators.figures import kpi_agg
from fanpulse.operators.ranking import (
    BUCKET_COLUMN,
    bucket_by_quantiles,
    bucket_by_range,
    with_running_agg,
    with_rank,
)
from fanpulse.operators.selection import filter_retweets, filter_not_null, latest_tweets
from fanpulse.scratch import materialize

TOP_TWEETS = 10
# Client label used when the store has no source column.
NO_SOURCE_COLUMN = "N/A"


def _collect_ordered_list(value_col: str, order_col: str) -> Column:
    entry = when(col(value_col).isNotNull(), struct(order_col, value_col))
    return sort_array(collect_list(entry)).getField(value_col)


def _summary_aggregates(order_col: str) -> list[Column]:
    return [
        count("tweet_id").alias("nb_tweets"),
        min_by("followers", order_col).alias("followers_count"),
        _collect_ordered_list("hashtags", order_col).alias("all_hashtags"),
    ]


def user_summary(
    tweets: DataFrame,
    keys: Sequence[str] = ("user_handle",),
    order_col: str = "store_id",
) -> DataFrame:
    """Return each author's count of non-null tweet ids, first follower count and hashtag lists in arrival order.

    To handle skew, rows are collected and sorted per bucket across many tasks, and the final aggregation only
    concatenates the sorted lists. The result must still fit in one array value; otherwise use `user_summary_pages`.
    """
    return (
        bucket_by_quantiles(tweets, order_col)
        .groupBy(*keys, BUCKET_COLUMN)
        .agg(*_summary_aggregates(order_col))
        .groupBy(*keys)
        .agg(
            F.sum("nb_tweets").alias("nb_tweets"),
            min_by("followers_count", BUCKET_COLUMN).alias("followers_count"),
            flatten(_collect_ordered_list("all_hashtags", BUCKET_COLUMN)).alias(
                "all_hashtags"
            ),
        )
    )


def user_summary_pages(tweets: DataFrame, page_rows: int = 1_000) -> DataFrame:
    """Compute `user_summary` for each `page` of an author's rows, keeping the size of each output row bounded."""
    # Wrap the handle in a struct to make the key null-safe.
    bucketed = bucket_by_quantiles(tweets, "store_id").withColumn(
        "author", struct("user_handle")
    )
    numbered = with_running_agg(bucketed, ["store_id"], ["author"], row_no=lit(1))
    page = ceil(col("row_no") / page_rows).alias("page")
    return numbered.groupBy("user_handle", page).agg(*_summary_aggregates("store_id"))


def user_summary_per_file(lines: DataFrame) -> DataFrame:
    """Compute `user_summary` for each input file of the feed."""
    keys = ["file_name", "user_handle"]
    tweets = parse_tweets(lines).select(
        *keys, "line_id", "tweet_id", "followers", "hashtags"
    )
    return user_summary(materialize(tweets), keys, "line_id")


def retweet_sort_order() -> list[Column]:
    """Return sort keys for stored rows: retweet count descending, with deterministic tie-breakers."""
    return [
        desc_nulls_last("retweet_count"),
        asc_nulls_last("tweet_id"),
        asc("store_id"),
    ]


def top_retweeted(tweets: DataFrame, k: int = TOP_TWEETS) -> DataFrame:
    """Return the `k` most retweeted rows, formatted for display. Duplicate deliveries are not removed."""
    sort_keys = retweet_sort_order()
    client = (
        source_label("source") if "source" in tweets.columns else lit(NO_SOURCE_COLUMN)
    )
    top_tweets = tweets.orderBy(*sort_keys).limit(k)
    return top_tweets.select(
        row_number().over(Window.orderBy(*sort_keys)).cast("long").alias("place"),
        "user_handle",
        "retweet_count",
        number_label("retweet_count", "count").alias("retweets_label"),
        "text",
        "date_only",
        language_label("lang").alias("lang"),
        client.alias("source_clean"),
    ).orderBy("place")


def compute_retweet_impact(tweets: DataFrame, k: int = TOP_TWEETS) -> DataFrame:
    """Sum retweets per author over the `k` most retweeted rows, in ascending order."""
    top_tweets = filter_not_null(top_retweeted(tweets, k), "user_handle")
    return (
        top_tweets.groupBy("user_handle")
        .agg(kpi_agg("retweets"))
        .orderBy("retweets", "user_handle")
    )


def compute_author_impact(stored_tweets: DataFrame) -> DataFrame:
    """Rank all authors by the total retweets of their deduplicated original tweets."""
    tweets = latest_tweets(
        stored_tweets, "user_handle", "is_retweet_id", "retweet_count", "favorite_count"
    )
    original_tweets = filter_not_null(
        filter_retweets(tweets, include=False), "user_handle"
    )
    author_stats = original_tweets.groupBy("user_handle").agg(
        kpi_agg("tweets"),
        kpi_agg("retweets"),
        total("favorite_count").alias("favorites"),
        top_label_by_score("tweet_id", coalesce("retweet_count", lit(0))).alias(
            "best_tweet_id"
        ),
    )
    return with_rank(author_stats, "retweets")


def compute_user_retention(tweets: DataFrame) -> DataFrame:
    """Compute daily cohort retention, with users assigned to cohorts by their first active day."""
    active_days = collect_set(utc_date("created_ts")).alias("days")
    users = (
        filter_not_null(tweets, "user_handle", "created_ts")
        .groupBy("user_handle")
        .agg(active_days)
    )
    user_days = users.select(
        array_min("days").alias("cohort_day"), explode("days").alias("day")
    )
    return (
        user_days.groupBy(
            "cohort_day", datediff("day", "cohort_day").cast("long").alias("days_later")
        )
        .agg(count("*").alias("users"))
        .withColumn(
            "cohort_size", F.max("users").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("pct", percent("users", "cohort_size"))
    )


def build_user_profile_history(stored_tweets: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each author's profile location.

    Each period has a tweet count and the first and last non-null follower counts. A null location is a distinct
    value. A period is valid until the next begins, and the current period has a null `valid_to`.
    Tweets are range-bucketed so that a high-volume author's periods are detected and numbered across many tasks.
    """
    order_cols = ["created_ts", "store_id"]
    author_col = "user_handle"
    tweets = filter_not_null(
        latest_tweets(
            stored_tweets, author_col, *order_cols, "user_location", "followers"
        ),
        author_col,
        "created_ts",
    )
    # Wrap the location in a struct to distinguish a null location from having no previous tweet.
    bucketed = bucket_by_range(
        tweets.drop("tweet_id"), [author_col, *order_cols]
    ).withColumn("place", struct("user_location"))
    bucket_ends = bucketed.groupBy(author_col, BUCKET_COLUMN).agg(
        max_by("place", struct(*order_cols)).alias("place")
    )
    prev_bucket_location = (
        lag("place")
        .over(Window.partitionBy(author_col).orderBy(BUCKET_COLUMN))
        .alias("handed_on")
    )
    prev_location = coalesce(
        lag("place").over(
            Window.partitionBy(author_col, BUCKET_COLUMN).orderBy(*order_cols)
        ),
        "handed_on",
    )
    flagged = bucketed.join(
        bucket_ends.select(author_col, BUCKET_COLUMN, prev_bucket_location),
        [author_col, BUCKET_COLUMN],
    )
    flagged = flagged.withColumn(
        "moves", (~col("place").eqNullSafe(prev_location)).cast("int")
    )

    followers_sort_key = when(col("followers").isNotNull(), struct(*order_cols))
    periods = materialize(
        with_running_agg(flagged, order_cols, [author_col], period_no=col("moves"))
        .groupBy(author_col, "period_no", "user_location")
        .agg(
            F.min("created_ts").alias("valid_from"),
            kpi_agg("tweets"),
            min_by("followers", followers_sort_key).alias("first_followers"),
            max_by("followers", followers_sort_key).alias("last_followers"),
        )
    )
    period_ends = periods.select(author_col, col("period_no") - 1, "valid_from").toDF(
        author_col, "period_no", "valid_to"
    )
    return periods.join(period_ends, [author_col, "period_no"], "left").select(
        author_col,
        "period_no",
        "user_location",
        "valid_from",
        "valid_to",
        "tweets",
        "first_followers",
        "last_followers",
    )
