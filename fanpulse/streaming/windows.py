"""Streaming counts over event-time windows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    posexplode,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from fanpulse.functions.tags import distinct_tags, team_tag
from fanpulse.functions.times import (
    SECONDS_PER_HOUR,
    format_utc_date,
    period_number,
    period_start,
)
from fanpulse.operators.football import get_best_rankings
from fanpulse.operators.hashtags import TOP_HASHTAGS, explode_hashtags
from fanpulse.operators.ranking import top_k_per_group
from fanpulse.operators.selection import filter_not_null
from fanpulse.sources.table import LoadId, Table, partition_by_month
from fanpulse.streaming.live_table import LiveTable
from fanpulse.streaming.runner import start_foreach_batch

SLOT_SECONDS = 600
SLOTS_PER_HOUR = SECONDS_PER_HOUR // SLOT_SECONDS
HASHTAG_COUNT_SCHEMA = "window_start timestamp, hashtag string, n bigint"
TEAM_BUZZ_SCHEMA = (
    "country string, hour_start timestamp, tweets bigint, world_ranking bigint"
)


def open_hashtag_windows(
    spark: SparkSession, path: str, k: int = TOP_HASHTAGS
) -> LiveTable:
    """Open the table of top hashtags per 1-hour window, sliding every 10 minutes. `k` must not exceed the writer's `k`."""

    def get_top_hashtags(candidates: DataFrame) -> DataFrame:
        # Counts only increase, so a top-k hashtag was also in the top k of the batch that last updated its count.
        latest_counts = candidates.groupBy("window_start", "hashtag").agg(
            F.max("n").alias("n")
        )
        top_hashtags = top_k_per_group(
            latest_counts, ["window_start"], [desc("n"), "hashtag"], k
        )
        return top_hashtags.select("window_start", "place", "hashtag", "n")

    return LiveTable(
        Table(
            spark,
            path,
            HASHTAG_COUNT_SCHEMA,
            partition_by_month(format_utc_date("window_start")),
        ),
        get_top_hashtags,
    )


def stream_hashtag_windows(
    tweets: DataFrame,
    path: str,
    every: str | None = None,
    lateness: str | None = None,
    k: int = TOP_HASHTAGS,
) -> StreamingQuery:
    """Maintain the `open_hashtag_windows` table.

    One state store entry holds a hashtag's counts for all six windows starting in an hour, so each occurrence updates
    two entries. By default there is no watermark and all windows stay open. A job that runs for months should pass
    `lateness`, such as `4 days`: Spark then finalizes older windows, evicts their state and drops rows that arrive later.
    """
    timestamped_tweets = filter_not_null(tweets, "created_ts")
    occurrences = filter_not_null(
        explode_hashtags(
            timestamped_tweets.withWatermark("created_ts", lateness)
            if lateness
            else timestamped_tweets
        ),
        "hashtag",
    )
    first_slot = period_number("hours.start", SLOT_SECONDS)

    def count_in_window(slot_offset: int) -> Column:
        return count_if(
            (col("slot") - first_slot).between(
                slot_offset, slot_offset + SLOTS_PER_HOUR - 1
            )
        )

    state_window = window("created_ts", "2 hours", "1 hour")
    slot = period_number("created_ts", SLOT_SECONDS)
    counts = (
        occurrences.select(state_window.alias("hours"), slot.alias("slot"), "hashtag")
        .groupBy("hours", "hashtag")
        .agg(array(*map(count_in_window, range(SLOTS_PER_HOUR))).alias("counts"))
        .select("hours", "hashtag", posexplode("counts").alias("number", "n"))
        .filter(col("n") > 0)
        .select(
            period_start(first_slot + col("number"), SLOT_SECONDS).alias(
                "window_start"
            ),
            "hashtag",
            "n",
        )
    )
    return start_foreach_batch(
        counts,
        open_hashtag_windows(tweets.sparkSession, path, k).merge_stateful,
        path,
        every,
    )


def open_team_buzz(spark: SparkSession, path: str) -> LiveTable:
    """Open the table of tweet counts per tagged team and UTC hour, with the team's best world ranking."""

    def sum_tweet_counts(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("country", "hour_start")
        return grouped.agg(
            F.sum("tweets").alias("tweets"),
            F.min("world_ranking").alias("world_ranking"),
        )

    month_partition = partition_by_month(format_utc_date("hour_start"))
    return LiveTable(
        Table(spark, path, TEAM_BUZZ_SCHEMA, month_partition, spread_by=["country"]),
        sum_tweet_counts,
    )


def stream_team_buzz(
    tweets: DataFrame, countries: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the `open_team_buzz` table, assuming `countries` is static. The query is stateless."""
    table = open_team_buzz(tweets.sparkSession, path)
    teams = get_best_rankings(countries).withColumns(
        {"country": col("team"), "tag": team_tag("team")}
    )
    hour_start = period_start(
        period_number("created_ts", SECONDS_PER_HOUR), SECONDS_PER_HOUR
    ).alias("hour_start")
    occurrences = filter_not_null(tweets, "created_ts").select(
        hour_start, explode(distinct_tags("hashtags")).alias("tag")
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        # Aggregate before the join to avoid skew: a popular tag contributes only one row per hour.
        table.merge(
            batch_df.groupBy("hour_start", "tag")
            .agg(count("*").alias("tweets"))
            .join(teams, "tag"),
            load_id,
        )

    return start_foreach_batch(occurrences, process_batch, path, every)
