"""Queries for the full overview and engagement reports, individual KPIs and language breakdowns."""

from pyspark.sql import DataFrame, SparkSession

from fanpulse.functions import labels
from fanpulse.operators import figures
from fanpulse.plans import reports
from fanpulse.plans.report_cache import ReportCache
from fanpulse.queries.sql import CLIENT_EXPR, SPLIT_KEYWORDS_EXPR, WORD_KEYWORDS_EXPR
from fanpulse.scratch import new_scratch_path
from fanpulse.sources.datasets import read_tweets, table_path
from fanpulse.sources.store import load_tweets
from fanpulse.sources.table import LoadId

_PCT_OF_TOTAL_EXPR = "100 * n / (SELECT count(*) FROM chosen)"
_PCT_OF_PANEL_EXPR = "100 * n / sum(n) OVER ()"


def _panel_sql(
    panel: str, label_expr: str, limit: int | str = "ALL", pct: str = "NULL"
) -> str:
    return f"""
    UNION ALL SELECT '{panel}', label, n, {pct} FROM (
        SELECT label, count(*) AS n FROM (SELECT {label_expr} AS label FROM chosen)
        WHERE label IS NOT NULL GROUP BY label ORDER BY n DESC, label LIMIT {limit})"""


_COMMON_PANELS_SELECT = f"""
SELECT 'kpi' AS panel, 'tweets' AS label, count(*) AS n, NULL::DOUBLE AS pct FROM chosen
UNION ALL SELECT 'kpi', 'users', count(DISTINCT user_handle), NULL FROM chosen
{_panel_sql("day", "date_only")}
{_panel_sql("language", "lang", pct=_PCT_OF_TOTAL_EXPR)}
{_panel_sql("hashtag", "unnest(hashtags)", 15, _PCT_OF_TOTAL_EXPR)}"""


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the overview dashboard panels for all stored tweets as one DataFrame in display order."""
    return reports.overview_report(
        load_tweets(spark, table_path(data_dir, "stored_tweets"))
    )


OVERVIEW_REPORT_SQL = f"""
WITH chosen AS (FROM stored_tweets)
{_COMMON_PANELS_SELECT}
UNION ALL (
    SELECT 'dominant', upper(lang), count(*), NULL FROM chosen GROUP BY lang ORDER BY count(*) DESC, lang LIMIT 1)
{_panel_sql("keyword", f"unnest({SPLIT_KEYWORDS_EXPR})", 20)}
{_panel_sql("source", CLIENT_EXPR, 10, _PCT_OF_TOTAL_EXPR)}
{_panel_sql("source_pie", CLIENT_EXPR, 8, _PCT_OF_PANEL_EXPR)}"""


def engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the engagement dashboard panels for all stored tweets as one DataFrame in display order."""
    return reports.engagement_report(
        load_tweets(spark, table_path(data_dir, "stored_tweets"))
    ).panels


_TOP_TEN_SUBQUERY = """(
    SELECT *, row_number() OVER (ORDER BY retweet_count DESC NULLS LAST, tweet_id NULLS LAST, store_id) AS place
    FROM chosen QUALIFY place <= 10)"""

# The enclosing query must provide the input tweets as a CTE named `chosen`.
ENGAGEMENT_PANELS_SELECT = f"""
{_COMMON_PANELS_SELECT}
UNION ALL SELECT 'kpi', 'retweets', coalesce(sum(retweet_count), 0)::BIGINT, NULL FROM chosen
UNION ALL SELECT 'kpi', 'locations', count(DISTINCT user_location), NULL FROM chosen
{_panel_sql("keyword", f"unnest({WORD_KEYWORDS_EXPR})", 20)}
{_panel_sql("source", CLIENT_EXPR, 8, _PCT_OF_PANEL_EXPR)}
{_panel_sql("location", "user_location", 10)}
{_panel_sql("leading_location", "user_location", 1)}
UNION ALL SELECT 'top_tweet', place::VARCHAR, retweet_count, NULL FROM {_TOP_TEN_SUBQUERY}
UNION ALL SELECT 'impact', user_handle, coalesce(sum(retweet_count), 0)::BIGINT, NULL FROM {_TOP_TEN_SUBQUERY}
    WHERE user_handle IS NOT NULL GROUP BY user_handle"""

ENGAGEMENT_REPORT_SQL = (
    f"WITH chosen AS (FROM stored_tweets) {ENGAGEMENT_PANELS_SELECT}"
)


def cached_engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the engagement report for French and Portuguese original tweets from counts cached for all filters."""
    cache = ReportCache(spark, new_scratch_path(spark, "report-cache"))
    cache.add(read_tweets(spark, data_dir), LoadId("stored_tweets"))
    return cache.engagement_report(["fr", "pt"], include_retweets=False).panels


CACHED_ENGAGEMENT_REPORT_SQL = f"""
WITH chosen AS (FROM stored_tweets WHERE lang IN ('fr', 'pt') AND is_retweet_id IS NULL) {ENGAGEMENT_PANELS_SELECT}"""


def filter_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for every combination of the language and retweet filters."""
    return figures.filter_kpi_cube(read_tweets(spark, data_dir))


FILTER_KPI_CUBE_SQL = """
WITH choices AS (
    SELECT langs, unnest([true, false]) AS include_retweets
    FROM unnest(['en', 'fr', 'pt', 'en,fr', 'en,pt', 'fr,pt', 'en,fr,pt']) AS c(langs)),
chosen AS (
    FROM choices LEFT JOIN stored_tweets
    ON list_contains(string_split(langs, ','), lang) AND (include_retweets OR is_retweet_id IS NULL)),
sized AS (SELECT *, count(*) OVER (PARTITION BY langs, include_retweets, lang) AS in_lang FROM chosen)
SELECT langs, include_retweets, count(store_id) AS tweets, count(DISTINCT user_handle) AS users,
    count(DISTINCT user_location) AS locations, coalesce(sum(retweet_count), 0)::BIGINT AS retweets,
    upper(first(lang ORDER BY in_lang DESC, lang)) AS dominant_lang
FROM sized GROUP BY ALL"""


def total_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the tweet store."""
    return figures.total_tweets(read_tweets(spark, data_dir))


TOTAL_TWEETS_SQL = "SELECT count(*) AS total_tweets FROM stored_tweets"


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct tweet authors."""
    return figures.count_distinct_users(read_tweets(spark, data_dir))


DISTINCT_USERS_SQL = "SELECT count(DISTINCT user_handle) AS users FROM stored_tweets"


def total_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the retweet counts of all stored tweets."""
    return figures.total_retweets(read_tweets(spark, data_dir))


TOTAL_RETWEETS_SQL = "SELECT coalesce(sum(retweet_count), 0)::BIGINT AS total_retweets FROM stored_tweets"


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct self-reported user locations."""
    return figures.count_distinct_locations(read_tweets(spark, data_dir))


DISTINCT_LOCATIONS_SQL = (
    "SELECT count(DISTINCT user_location) AS locations FROM stored_tweets"
)


def dominant_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent language."""
    return figures.get_dominant_language(read_tweets(spark, data_dir))


DOMINANT_LANGUAGE_SQL = """
SELECT (SELECT upper(lang) FROM stored_tweets GROUP BY lang ORDER BY count(*) DESC, lang LIMIT 1) AS dominant_lang"""


def available_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the dashboard language filter."""
    return figures.get_available_languages(read_tweets(spark, data_dir))


AVAILABLE_LANGUAGES_SQL = """
SELECT lang, row_number() OVER (ORDER BY lang) AS place, upper(lang) AS label FROM stored_tweets GROUP BY lang"""


def language_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's row count and percentage of the total."""
    return figures.compute_language_share(read_tweets(spark, data_dir))


LANGUAGE_SHARE_SQL = "SELECT lang, count(*) AS n, 100 * n / sum(n) OVER () AS pct FROM stored_tweets GROUP BY lang"


def language_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored tweet's language code as a dashboard label."""
    return read_tweets(spark, data_dir).select(
        "store_id", labels.language_label("lang").alias("label")
    )


LANGUAGE_LABEL_SQL = "SELECT store_id, upper(lang) AS label FROM stored_tweets"


def number_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored tweet's retweet count and retweets per 100 followers as dashboard labels."""
    return read_tweets(spark, data_dir).select(
        "store_id",
        labels.number_label("retweet_count", "count").alias("retweets_label"),
        labels.number_label(
            labels.percent("retweet_count", "followers"), "percent"
        ).alias("rate_label"),
    )


NUMBER_LABEL_SQL = """
SELECT store_id, format('{:,}', retweet_count) AS retweets_label,
    printf('%.1f%%', retweet_count / nullif(followers, 0) * 100) AS rate_label
FROM stored_tweets"""
