"""Tweet volume over time."""

from pyspark.sql import DataFrame, SparkSession

from fanpulse.operators import figures, timeline
from fanpulse.queries.sql import STORED_CTE
from fanpulse.sources.datasets import read_tweets


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows per day."""
    return timeline.daily_volume(read_tweets(spark, data_dir))


DAILY_VOLUME_SQL = "SELECT date_only, count(*) AS n FROM stored_tweets WHERE date_only IS NOT NULL GROUP BY ALL"


def daily_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows per day, sorted by date."""
    return timeline.count_by_day(read_tweets(spark, data_dir))


DAILY_TIMELINE_SQL = f"{DAILY_VOLUME_SQL} ORDER BY date_only"


def percent_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's percentage of all stored rows. The total includes rows with a null date."""
    tweets = read_tweets(spark, data_dir)
    return figures.with_percent_of_total(timeline.daily_volume(tweets), tweets)


PERCENT_OF_TOTAL_SQL = f"SELECT *, n / (SELECT count(*) FROM stored_tweets) * 100 AS pct FROM ({DAILY_VOLUME_SQL})"


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per language and hour, zero-filling empty hours, with rolling 24-hour and cumulative totals."""
    return timeline.compute_hourly_volume(read_tweets(spark, data_dir))


HOURLY_VOLUME_SQL = f"""
WITH {STORED_CTE},
counts AS (
    SELECT lang, date_trunc('hour', created_ts) AS hour_start, count(*) AS n
    FROM stored WHERE created_ts IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT lang, midnight + to_hours(h) AS hour_start
    FROM (SELECT DISTINCT lang FROM counts), (SELECT DISTINCT hour_start::DATE AS midnight FROM counts), range(24) t(h))
SELECT lang, hour_start, coalesce(n, 0) AS n,
    coalesce(sum(n) OVER (PARTITION BY lang ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING), 0)::BIGINT AS n_24h,
    coalesce(sum(n) OVER (PARTITION BY lang ORDER BY hour_start), 0)::BIGINT AS n_so_far
FROM grid LEFT JOIN counts USING (lang, hour_start)"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute windows in which volume spikes (e.g. after a goal), each with its top hashtag."""
    return timeline.detect_volume_spikes(read_tweets(spark, data_dir))


VOLUME_SPIKES_SQL = f"""
WITH {STORED_CTE},
timed AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, created_ts) AS window_start, hashtags
    FROM stored WHERE created_ts IS NOT NULL),
windows AS (
    SELECT window_start, count(*) AS n,
        (sum(n) OVER (ORDER BY window_start RANGE INTERVAL 60 MINUTE PRECEDING) - n)::BIGINT AS previous_hour
    FROM timed GROUP BY window_start),
leaders AS (
    SELECT window_start, first(hashtag ORDER BY uses DESC, hashtag) AS top_hashtag
    FROM (SELECT *, count(*) AS uses FROM (SELECT window_start, unnest(hashtags) AS hashtag FROM timed) GROUP BY ALL)
    WHERE hashtag IS NOT NULL GROUP BY ALL)
FROM windows LEFT JOIN leaders USING (window_start) WHERE n >= 5 AND 2 * n >= previous_hour"""
