"""Queries for hashtag counts, share of voice, trends, co-occurrence and communities."""

from pyspark.sql import DataFrame, SparkSession

from fanpulse.functions.labels import number_label
from fanpulse.graph import communities
from fanpulse.operators import hashtags
from fanpulse.queries.sql import STORED_CTE, lower
from fanpulse.sources.datasets import read_tweets


def explode_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode stored tweets into one row per hashtag occurrence, with a null hashtag for tweets that have none."""
    return hashtags.explode_hashtags(read_tweets(spark, data_dir)).select(
        "store_id", "hashtag"
    )


EXPLODE_HASHTAGS_SQL = "SELECT store_id, unnest(if(len(hashtags) > 0, hashtags, [NULL])) AS hashtag FROM stored_tweets"

_SHARE_OF_VOICE_SELECT = f"""
SELECT hashtag, count(*) AS n, n / (SELECT count(*) FROM stored_tweets) * 100 AS pct
FROM ({EXPLODE_HASHTAGS_SQL}) WHERE hashtag IS NOT NULL GROUP BY hashtag"""


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's count and share of voice, with a percentage label for charts."""
    return hashtags.compute_share_of_voice(read_tweets(spark, data_dir)).withColumn(
        "pct_label", number_label("pct", "percent")
    )


HASHTAG_COUNTS_SQL = (
    f"SELECT *, printf('%.1f%%', pct) AS pct_label FROM ({_SHARE_OF_VOICE_SELECT})"
)


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 hashtags by share of voice."""
    return hashtags.top_hashtags(read_tweets(spark, data_dir))


TOP_HASHTAGS_SQL = f"{_SHARE_OF_VOICE_SELECT} ORDER BY n DESC, hashtag LIMIT 15"


def daily_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 hashtags per day and language."""
    return hashtags.daily_top_hashtags(read_tweets(spark, data_dir))


DAILY_TOP_HASHTAGS_SQL = """
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY date_only, lang) AS size FROM stored_tweets),
counts AS (
    SELECT *, count(*) AS n FROM (SELECT date_only, lang, size, unnest(hashtags) AS hashtag FROM sized)
    WHERE date_only IS NOT NULL AND hashtag IS NOT NULL GROUP BY ALL)
SELECT date_only, lang, row_number() OVER (PARTITION BY date_only, lang ORDER BY n DESC, hashtag) AS place,
    hashtag, n, 100 * n / size AS pct
FROM counts QUALIFY place <= 15"""


def hashtag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hashtags case-insensitively and return each one's distinct tweet count and most common spelling."""
    return hashtags.summarize_hashtag_spellings(read_tweets(spark, data_dir))


HASHTAG_SPELLINGS_SQL = f"""
WITH {STORED_CTE},
uses AS (
    SELECT DISTINCT tweet_id, form FROM (SELECT tweet_id, unnest(hashtags) AS form FROM tweets) WHERE form IS NOT NULL)
SELECT tag, count(DISTINCT tweet_id) AS tweets, count(DISTINCT form) AS spellings,
    first(form ORDER BY carriers DESC, form) AS usual_spelling,
    100 * count(DISTINCT tweet_id) / (SELECT count(*) FROM tweets) AS pct
FROM (SELECT *, {lower('form')} AS tag, count(*) OVER (PARTITION BY form) AS carriers FROM uses) GROUP BY tag"""


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 10 hashtags by day-over-day growth."""
    return hashtags.trending_hashtags(read_tweets(spark, data_dir))


TRENDING_HASHTAGS_SQL = f"""
WITH {STORED_CTE},
counts AS (
    SELECT created_ts::DATE AS tweet_day, tag, count(*) AS n FROM tagged WHERE created_ts IS NOT NULL GROUP BY ALL),
grown AS (
    SELECT today.*, coalesce(earlier.n, 0) AS n_before, (today.n + 1) / (n_before + 1) AS growth
    FROM counts today LEFT JOIN counts earlier ON earlier.tag = today.tag AND earlier.tweet_day = today.tweet_day - 1)
SELECT tweet_day, row_number() OVER (PARTITION BY tweet_day ORDER BY growth DESC, n DESC, tag) AS place,
    tag, n, n_before, growth
FROM grown WHERE n >= 3 AND n > n_before QUALIFY place <= 10"""


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for hashtag pairs."""
    return hashtags.compute_hashtag_pairs(read_tweets(spark, data_dir))


HASHTAG_PAIRS_SQL = f"""
WITH {STORED_CTE},
sized AS (SELECT store_id, tag, count(*) OVER (PARTITION BY tag) AS size FROM tagged)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n, a.size AS n_a, b.size AS n_b,
    count(*) * (SELECT count(*) FROM stored) / (a.size * b.size) AS lift
FROM sized a JOIN sized b ON a.store_id = b.store_id AND a.tag < b.tag GROUP BY a.tag, b.tag, a.size, b.size"""


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the hashtag co-occurrence graph."""
    return communities.hashtag_communities(read_tweets(spark, data_dir))
