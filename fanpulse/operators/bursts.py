"""Burst detection: sessions, hyperactive users and coordinated posts.

Tweets are pre-aggregated into fixed time slots. A window partitioned by user or text then processes at most one
row per slot, regardless of how many tweets that user or text has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    unix_micros,
    when,
)

from fanpulse.functions.ordering import top_label_by_score
from fanpulse.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    period_number,
    seconds_between,
)
from fanpulse.operators.figures import kpi_agg, sums
from fanpulse.operators.selection import (
    filter_retweets,
    filter_not_null,
    is_retweet,
    latest_tweets,
)
from fanpulse.operators.skew import SkewedKeys, skew_join

SESSION_GAP_SECONDS = 1_800


def time_span_aggs(
    start_col: str = "created_ts", end_col: str = "created_ts"
) -> tuple[Column, Column]:
    """Return the aggregate expressions for `first_ts` and `last_ts`."""
    return F.min(start_col).alias("first_ts"), F.max(end_col).alias("last_ts")


def with_burst_start(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add `burst_start` to each span from `first_ts` to `last_ts`. A gap over `gap_seconds` starts a new burst."""
    window = Window.partitionBy(*keys).orderBy("first_ts")
    idle_seconds = seconds_between(
        F.max("last_ts").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        "first_ts",
    )
    new_burst_ts = when(
        idle_seconds.isNull() | (idle_seconds > gap_seconds), col("first_ts")
    )
    return spans.withColumn("burst_start", new_burst_ts).withColumn(
        "burst_start", F.max("burst_start").over(window)
    )


def build_partial_sessions(
    tweets: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate rows by user and time slot. A slot is no longer than the gap, so its rows share a session."""
    return (
        filter_not_null(tweets, "user_handle", "created_ts")
        .groupBy("user_handle", period_number("created_ts", gap_seconds).alias("slot"))
        .agg(
            *time_span_aggs(),
            kpi_agg("tweets"),
            count_if(is_retweet()).alias("retweet_rows"),
        )
        .drop("slot")
    )


def merge_sessions(
    pieces: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge full or partial sessions that overlap or are at most `gap_seconds` apart."""
    return (
        with_burst_start(pieces, ["user_handle"], gap_seconds)
        .groupBy("user_handle", "burst_start")
        .agg(*time_span_aggs("first_ts", "last_ts"), *sums("tweets", "retweet_rows"))
        .drop("burst_start")
    )


def find_hyperactive_users(
    stored_tweets: DataFrame,
    min_tweets: int = 10,
    window_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Find users with at least `min_tweets` distinct tweets in a sliding window, and report their peak activity."""
    tweets = filter_not_null(
        latest_tweets(stored_tweets, "user_handle", "created_ts", "text"),
        "user_handle",
        "created_ts",
    )
    peaks = (
        _with_rolling_count(tweets, window_seconds)
        .filter(col("recent") >= min_tweets)
        .groupBy("user_handle")
        .agg(
            F.max("recent").alias("peak_tweets"),
            top_label_by_score("created_ts", "recent").alias("peak_ts"),
        )
    )
    user_stats = tweets.groupBy("user_handle").agg(
        kpi_agg("tweets"),
        count_distinct(unhex(sha2("text", 256))).alias("distinct_texts"),
        count_distinct(period_number("created_ts", SECONDS_PER_DAY)).alias(
            "active_days"
        ),
    )
    return peaks.join(user_stats, "user_handle")


def _with_rolling_count(tweets: DataFrame, window_seconds: int) -> DataFrame:
    """For each user and tweet timestamp, count the user's tweets in the trailing `window_seconds`.

    Time is split into slots of that length, and each timestamp also emits an expiry event in the next slot, at
    the offset where it leaves the window. Two sums within each slot then give the count in linear time.
    """
    timestamp_counts = tweets.groupBy("user_handle", "created_ts").count()
    events = timestamp_counts.withColumn(
        "expires", explode(array(lit(False), lit(True)))
    )
    is_expiry = col("expires")
    count = col("count")
    events = events.withColumns(
        {
            "slot": period_number("created_ts", window_seconds) + is_expiry.cast("int"),
            "moment": pmod(
                unix_micros("created_ts"), lit(window_seconds * MICROS_PER_SECOND)
            ),
        }
    )
    slot_window = Window.partitionBy("user_handle", "slot").orderBy("moment")
    full_slot_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prev_slot_count = F.sum(when(is_expiry, count).otherwise(0)).over(full_slot_window)
    running_delta = F.sum(when(is_expiry, -count).otherwise(count)).over(slot_window)
    return events.withColumn("recent", prev_slot_count + running_delta).filter(
        ~is_expiry
    )


def find_coordinated_posts(
    stored_tweets: DataFrame, min_users: int = 5, gap_seconds: int = 600
) -> DataFrame:
    """Find bursts in which at least `min_users` accounts posted identical text, excluding retweets."""
    slot_keys = ["text", "slot"]

    def prepare_original_posts(tweets: DataFrame) -> DataFrame:
        original_tweets = filter_not_null(
            filter_retweets(tweets, include=False), "user_handle", "created_ts"
        )
        return original_tweets.filter(col("text") != "").withColumn(
            "slot", period_number("created_ts", gap_seconds)
        )

    posts = prepare_original_posts(
        latest_tweets(
            stored_tweets, "user_handle", "created_ts", "text", "is_retweet_id"
        )
    )
    slot_stats = posts.groupBy(*slot_keys).agg(*time_span_aggs(), kpi_agg("tweets"))
    large_bursts = (
        with_burst_start(slot_stats, ["text"], gap_seconds)
        .select(
            *slot_keys,
            "burst_start",
            F.sum("tweets")
            .over(Window.partitionBy("text", "burst_start"))
            .alias("size"),
        )
        .filter(col("size") >= min_users)
    )
    first_user = F.min(struct("created_ts", "user_handle")).getField("user_handle")
    return (
        skew_join(
            posts,
            large_bursts,
            slot_keys,
            heavy=SkewedKeys(prepare_original_posts(stored_tweets), slot_keys),
        )
        .groupBy("text", "burst_start")
        .agg(
            *time_span_aggs(),
            kpi_agg("tweets"),
            kpi_agg("users"),
            first_user.alias("first_user"),
        )
        .filter(col("users") >= min_users)
        .drop("burst_start")
    )
