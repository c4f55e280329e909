"""Tweet volume over time. After the first aggregation, row counts scale with the time range, not the tweet count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from fanpulse.functions.labels import total
from fanpulse.functions.ordering import top_label_by_score
from fanpulse.functions.times import SECONDS_PER_HOUR, period_number, period_start
from fanpulse.operators.hashtags import hashtag_counts
from fanpulse.operators.selection import filter_not_null

HOURS_PER_DAY = 24
SPIKE_WINDOW_SECONDS = 600
WINDOWS_PER_HOUR = SECONDS_PER_HOUR // SPIKE_WINDOW_SECONDS


def daily_volume(tweets: DataFrame) -> DataFrame:
    """Count rows per day. Days without tweets and tweets with a null date are excluded."""
    return (
        filter_not_null(tweets, "date_only")
        .groupBy("date_only")
        .agg(count("*").alias("n"))
    )


def count_by_day(tweets: DataFrame) -> DataFrame:
    """Count rows per day, sorted by date."""
    return daily_volume(tweets).orderBy("date_only")


def compute_hourly_volume(tweets: DataFrame) -> DataFrame:
    """Count rows per language and hour, with rolling 24-hour and cumulative totals.

    For each day with any tweets, missing hours are zero-filled for every language so that charts show inactivity as zero.
    """
    hour = period_number("created_ts", SECONDS_PER_HOUR).alias("hour")
    counts = (
        filter_not_null(tweets, "created_ts")
        .groupBy("lang", hour)
        .agg(count("*").alias("n"))
    )
    day_start_hour = col("hour") - pmod("hour", lit(HOURS_PER_DAY))
    zero_counts = (
        counts.agg(
            collect_set("lang").alias("langs"),
            collect_set(day_start_hour).alias("midnights"),
        )
        .select("langs", explode("midnights").alias("first"))
        .select(
            "langs",
            explode(sequence("first", col("first") + HOURS_PER_DAY - 1)).alias("hour"),
        )
        .select(explode("langs").alias("lang"), "hour", lit(0).alias("n"))
    )
    hourly_counts = (
        counts.unionByName(zero_counts)
        .groupBy("lang", "hour")
        .agg(F.sum("n").alias("n"))
    )
    lang_window = Window.partitionBy("lang").orderBy("hour")
    return hourly_counts.select(
        "lang",
        period_start(col("hour"), SECONDS_PER_HOUR).alias("hour_start"),
        "n",
        F.sum("n").over(lang_window.rangeBetween(1 - HOURS_PER_DAY, 0)).alias("n_24h"),
        F.sum("n").over(lang_window).alias("n_so_far"),
    )


def detect_volume_spikes(
    tweets: DataFrame, min_tweets: int = 5, factor: float = 3
) -> DataFrame:
    """Find ten-minute windows with at least `factor` times the previous hour's mean volume, and their top hashtag."""
    slotted_tweets = filter_not_null(tweets, "created_ts").withColumn(
        "slot", period_number("created_ts", SPIKE_WINDOW_SECONDS)
    )
    # Explode each count into its own window and those of the following hour to avoid a global sort.
    slot_offset = col("ahead")
    spikes = (
        slotted_tweets.groupBy("slot")
        .count()
        .withColumn("ahead", explode(sequence(lit(0), lit(WINDOWS_PER_HOUR))))
        .groupBy((col("slot") + slot_offset).alias("slot"))
        .agg(
            total(when(slot_offset == 0, col("count"))).alias("n"),
            total(when(slot_offset > 0, col("count"))).alias("previous_hour"),
        )
        .filter(
            (col("n") >= min_tweets)
            & (col("n") * WINDOWS_PER_HOUR >= col("previous_hour") * factor)
        )
    )
    top_hashtags = (
        hashtag_counts(slotted_tweets, ["slot"])
        .groupBy("slot")
        .agg(top_label_by_score("hashtag", "n").alias("top_hashtag"))
    )
    return spikes.join(top_hashtags, "slot", "left").select(
        period_start(col("slot"), SPIKE_WINDOW_SECONDS).alias("window_start"),
        "n",
        "previous_hour",
        "top_hashtag",
    )
