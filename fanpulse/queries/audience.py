"""Audience queries: client applications and user locations."""

from pyspark.sql import DataFrame, SparkSession

from fanpulse.functions import labels
from fanpulse.operators import clients, places
from fanpulse.operators.figures import with_percent_of_total
from fanpulse.queries.sql import CLIENT_EXPR, lower
from fanpulse.sources.datasets import read_table, read_tweets


def source_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each stored row's client application name from its HTML anchor."""
    return read_tweets(spark, data_dir).select(
        "store_id", labels.source_label("source").alias("source_clean")
    )


SOURCE_LABEL_SQL = f"SELECT store_id, {CLIENT_EXPR} AS source_clean FROM stored_tweets"


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's row count and percentage of all rows."""
    tweets = read_tweets(spark, data_dir)
    return with_percent_of_total(clients.count_by_source(tweets), tweets)


SOURCE_COUNTS_SQL = f"""
SELECT source_clean, count(*) AS n, 100 * n / sum(n) OVER () AS pct FROM ({SOURCE_LABEL_SQL}) GROUP BY source_clean"""


def source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clients with their percentage of all rows."""
    return clients.compute_source_share(read_tweets(spark, data_dir))


SOURCE_SHARE_SQL = f"{SOURCE_COUNTS_SQL} ORDER BY n DESC, source_clean LIMIT 10"


def top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight clients with their percentage of the top-eight total."""
    return clients.get_top_sources(read_tweets(spark, data_dir))


TOP_SOURCES_SQL = f"""
SELECT source_clean, n, 100 * n / sum(n) OVER () AS pct
FROM ({SOURCE_COUNTS_SQL} ORDER BY n DESC, source_clean LIMIT 8)"""


def source_mix_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's tweet counts by language, distinct users and retweet percentage."""
    return clients.compute_source_mix_by_language(read_tweets(spark, data_dir))


SOURCE_MIX_BY_LANGUAGE_SQL = f"""
SELECT {CLIENT_EXPR} AS source_clean, count(*) FILTER (lang = 'en') AS en_tweets, count(*) FILTER (lang = 'fr') AS fr_tweets,
    count(*) FILTER (lang = 'pt') AS pt_tweets, count(*) AS tweets, count(DISTINCT user_handle) AS users,
    100 * count(is_retweet_id) / count(*) AS retweet_pct
FROM stored_tweets GROUP BY ALL"""


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and rank of each user location."""
    return places.rank_locations(read_tweets(spark, data_dir))


LOCATION_COUNTS_SQL = """
SELECT user_location, count(*) AS n, row_number() OVER (ORDER BY n DESC, user_location) AS place
FROM stored_tweets WHERE user_location IS NOT NULL GROUP BY user_location"""


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent locations."""
    return places.top_locations(read_tweets(spark, data_dir))


TOP_LOCATIONS_SQL = (
    f"SELECT user_location, n FROM ({LOCATION_COUNTS_SQL}) WHERE place <= 10"
)


def leading_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent location."""
    return places.leading_location(read_tweets(spark, data_dir))


LEADING_LOCATION_SQL = (
    f"SELECT user_location, n FROM ({LOCATION_COUNTS_SQL}) WHERE place = 1"
)


def town_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets and distinct users per normalized town name."""
    return places.count_by_town(read_tweets(spark, data_dir))


_TOWN_EXPR = lower("trim(split_part(user_location, ',', 1), ' ')")

TOWN_COUNTS_SQL = f"""
SELECT town, count(*) AS tweets, count(DISTINCT user_handle) AS users, count(DISTINCT user_location) AS spellings,
    first(user_location ORDER BY uses DESC, user_location) AS usual_spelling
FROM (SELECT *, {_TOWN_EXPR} AS town, count(*) OVER (PARTITION BY user_location) AS uses FROM stored_tweets)
WHERE town <> '' GROUP BY town"""


def host_city_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host city's tweet count, distinct users and percentage of all tweets with a location."""
    return places.compute_host_city_activity(
        read_tweets(spark, data_dir), read_table(spark, data_dir, "host_cities")
    )


HOST_CITY_ACTIVITY_SQL = f"""
SELECT city, count(store_id) AS tweets, count(DISTINCT user_handle) AS users,
    100 * count(store_id) / (SELECT nullif(count(user_location), 0) FROM stored_tweets) AS pct
FROM host_cities LEFT JOIN stored_tweets ON {_TOWN_EXPR} = {lower("city")}
GROUP BY city"""
