"""Tweet location statistics, based on the free-text location in each author's profile."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, lower

from fanpulse.functions.labels import percent
from fanpulse.functions.ordering import top_label_by_score
from fanpulse.functions.tags import town_key
from fanpulse.operators.figures import kpi_agg, row_count
from fanpulse.operators.ranking import top_k, with_row_number
from fanpulse.operators.selection import filter_has_location
from fanpulse.operators.skew import skew_join

TOP_LOCATIONS = 10


def count_by_location(tweets: DataFrame) -> DataFrame:
    """Count rows (not distinct users) per raw location string."""
    return (
        filter_has_location(tweets).groupBy("user_location").agg(count("*").alias("n"))
    )


def rank_locations(tweets: DataFrame) -> DataFrame:
    """Rank all locations by row count, assigning each a unique `place`."""
    return with_row_number(count_by_location(tweets), [desc("n"), "user_location"])


def top_locations(tweets: DataFrame, k: int = TOP_LOCATIONS) -> DataFrame:
    """Return the `k` most frequent locations."""
    return top_k(count_by_location(tweets), "user_location", k)


def leading_location(tweets: DataFrame) -> DataFrame:
    """Return the most frequent location, or an empty DataFrame if no tweet has one."""
    return top_locations(tweets, 1)


def count_by_town(tweets: DataFrame) -> DataFrame:
    """Count tweets and users per town, ignoring case, surrounding whitespace and region."""
    town_tweets = tweets.withColumn("town", town_key("user_location")).filter(
        col("town") != ""
    )
    spellings = (
        town_tweets.groupBy("town", "user_location")
        .count()
        .groupBy("town")
        .agg(
            count("*").alias("spellings"),
            top_label_by_score("user_location", "count").alias("usual_spelling"),
        )
    )
    return (
        town_tweets.groupBy("town")
        .agg(kpi_agg("tweets"), kpi_agg("users"))
        .join(spellings, "town")
    )


def filter_host_city_tweets(tweets: DataFrame, cities: DataFrame) -> DataFrame:
    """Keep tweets whose location matches a host city, adding the lowercased city name as `town`."""
    town_tweets = filter_has_location(tweets).withColumn(
        "town", town_key("user_location")
    )
    return skew_join(
        town_tweets, cities.select(lower("city").alias("town")), ["town"], "left_semi"
    )


def count_by_host_city(
    host_city_tweets: DataFrame, cities: DataFrame, *count_aggs: Column
) -> DataFrame:
    """Compute the given counts per `city` from `filter_host_city_tweets` output. Cities without tweets get 0."""
    towns = cities.select("city", lower("city").alias("town"))
    return (
        towns.join(host_city_tweets.groupBy("town").agg(*count_aggs), "town", "left")
        .drop("town")
        .fillna(0)
    )


def compute_host_city_activity(tweets: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute each host city's tweet and user counts, and its percentage of all tweets that have a location."""
    host_city_tweets = filter_host_city_tweets(
        tweets.select("user_handle", "user_location"), cities
    )
    city_counts = count_by_host_city(
        host_city_tweets, cities, kpi_agg("tweets"), kpi_agg("users")
    )
    return city_counts.withColumn(
        "pct", percent("tweets", row_count(filter_has_location(tweets)))
    )
