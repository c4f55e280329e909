"""Author queries: summaries, impact, retention and bot detection."""

from pyspark.sql import DataFrame, SparkSession

from fanpulse.operators import authors, bursts
from fanpulse.queries.sql import CLIENT_EXPR, STORED_CTE
from fanpulse.sources.datasets import read_tweets


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's tweet count, first follower count and hashtag lists."""
    return authors.user_summary(read_tweets(spark, data_dir))


_SUMMARY_AGGS = """count(tweet_id) AS nb_tweets, first(followers ORDER BY store_id) AS followers_count,
    coalesce(list(hashtags ORDER BY store_id) FILTER (hashtags IS NOT NULL), []) AS all_hashtags"""

USER_SUMMARY_SQL = (
    f"SELECT user_handle, {_SUMMARY_AGGS} FROM stored_tweets GROUP BY ALL"
)


def user_summary_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author in pages of 1,000 input rows, which bounds output row size for high-volume authors."""
    return authors.user_summary_pages(read_tweets(spark, data_dir))


USER_SUMMARY_PAGES_SQL = f"""
SELECT user_handle, page, {_SUMMARY_AGGS}
FROM (SELECT *, (row_number() OVER (PARTITION BY user_handle ORDER BY store_id) + 999) // 1000 AS page
    FROM stored_tweets)
GROUP BY ALL"""


def top_retweeted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most retweeted rows, with author, text, day, language and client."""
    return authors.top_retweeted(read_tweets(spark, data_dir))


TOP_RETWEETED_SQL = f"""
SELECT row_number() OVER (ORDER BY retweet_count DESC NULLS LAST, tweet_id NULLS LAST, store_id) AS place,
    user_handle, retweet_count, format('{{:,}}', retweet_count) AS retweets_label, text, date_only,
    upper(lang) AS lang, {CLIENT_EXPR} AS source_clean
FROM stored_tweets QUALIFY place <= 10"""


def retweet_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum retweets per author within the ten most retweeted rows."""
    return authors.compute_retweet_impact(read_tweets(spark, data_dir))


RETWEET_IMPACT_SQL = f"""
SELECT user_handle, coalesce(sum(retweet_count), 0)::BIGINT AS retweets
FROM ({TOP_RETWEETED_SQL}) WHERE user_handle IS NOT NULL GROUP BY ALL"""


def author_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by the total retweet count of their original tweets."""
    return authors.compute_author_impact(read_tweets(spark, data_dir))


AUTHOR_IMPACT_SQL = f"""
WITH {STORED_CTE}
SELECT user_handle, count(*) AS tweets, coalesce(sum(retweet_count), 0)::BIGINT AS retweets,
    coalesce(sum(favorite_count), 0)::BIGINT AS favorites,
    first(tweet_id ORDER BY coalesce(retweet_count, 0) DESC, tweet_id) AS best_tweet_id,
    rank() OVER (ORDER BY retweets DESC) AS place
FROM tweets WHERE is_retweet_id IS NULL AND user_handle IS NOT NULL GROUP BY user_handle"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cohort retention, grouping users by their first active day."""
    return authors.compute_user_retention(read_tweets(spark, data_dir))


USER_RETENTION_SQL = f"""
WITH {STORED_CTE},
visits AS (
    SELECT DISTINCT user_handle, created_ts::DATE AS active FROM stored
    WHERE user_handle IS NOT NULL AND created_ts IS NOT NULL),
cohorts AS (
    SELECT user_handle, min(active) AS cohort_day, count(*) OVER (PARTITION BY cohort_day) AS cohort_size
    FROM visits GROUP BY user_handle)
SELECT cohort_day, active - cohort_day AS days_later, count(*) AS users, cohort_size, 100 * users / cohort_size AS pct
FROM visits JOIN cohorts USING (user_handle) GROUP BY cohort_day, days_later, cohort_size"""


def hyperactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible bots: users who sent ten or more tweets within an hour."""
    return bursts.find_hyperactive_users(read_tweets(spark, data_dir))


HYPERACTIVE_USERS_SQL = f"""
WITH {STORED_CTE},
counted AS (
    SELECT *,
        count(*) OVER (PARTITION BY user_handle ORDER BY epoch_us(created_ts) RANGE 3599999999 PRECEDING) AS recent
    FROM tweets WHERE user_handle IS NOT NULL AND created_ts IS NOT NULL)
SELECT user_handle, max(recent) AS peak_tweets, first(created_ts ORDER BY recent DESC, created_ts) AS peak_ts,
    count(*) AS tweets, count(DISTINCT text) AS distinct_texts, count(DISTINCT created_ts::DATE) AS active_days
FROM counted GROUP BY ALL HAVING peak_tweets >= 10"""


def coordinated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible campaigns: bursts in which five or more accounts posted identical text, excluding retweets."""
    return bursts.find_coordinated_posts(read_tweets(spark, data_dir))


COORDINATED_POSTS_SQL = f"""
WITH {STORED_CTE},
gaps AS (
    SELECT *, created_ts > lag(created_ts) OVER (PARTITION BY text ORDER BY created_ts) + INTERVAL 600 SECOND AS opens
    FROM tweets WHERE is_retweet_id IS NULL AND text <> '' AND user_handle IS NOT NULL AND created_ts IS NOT NULL),
bursts AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY text ORDER BY created_ts) AS burst FROM gaps)
SELECT text, min(created_ts) AS first_ts, max(created_ts) AS last_ts, count(*) AS tweets,
    count(DISTINCT user_handle) AS users, first(user_handle ORDER BY created_ts, user_handle) AS first_user
FROM bursts GROUP BY text, burst HAVING users >= 5"""


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each author's location, with the first and last follower count per period."""
    return authors.build_user_profile_history(read_tweets(spark, data_dir))


USER_PROFILE_HISTORY_SQL = f"""
WITH {STORED_CTE},
marked AS (
    SELECT *, row_number() OVER timeline AS tweet_no,
        tweet_no = 1 OR user_location IS DISTINCT FROM lag(user_location) OVER timeline AS moves
    FROM tweets WHERE user_handle IS NOT NULL AND created_ts IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_handle ORDER BY created_ts, store_id)),
numbered AS (
    SELECT *, count(*) FILTER (moves) OVER (PARTITION BY user_handle ORDER BY tweet_no) AS period_no FROM marked)
SELECT user_handle, period_no, user_location, min(created_ts) AS valid_from,
    lead(min(created_ts)) OVER (PARTITION BY user_handle ORDER BY period_no) AS valid_to, count(*) AS tweets,
    arg_min(followers, tweet_no) AS first_followers, arg_max(followers, tweet_no) AS last_followers
FROM numbered GROUP BY user_handle, period_no, user_location"""
