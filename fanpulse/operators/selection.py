"""Filters and deduplication for selecting the stored rows used in a report or analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct


def is_retweet() -> Column:
    """Return whether a row is a retweet, based only on `is_retweet_id`. An `RT` prefix in the text is ignored."""
    return col("is_retweet_id").isNotNull()


def select_languages(
    tweets: DataFrame, langs: Sequence[str] | None = None
) -> DataFrame:
    """Filter by language. `None` matches any non-null language; an empty sequence matches nothing."""
    lang = col("lang")
    return tweets.filter(lang.isNotNull() if langs is None else lang.isin(*langs))


def filter_retweets(tweets: DataFrame, include: bool = True) -> DataFrame:
    """Return all rows if `include` is true, otherwise only original tweets."""
    return tweets if include else tweets.filter(~is_retweet())


def select_tweets(
    tweets: DataFrame, langs: Sequence[str] | None = None, include_retweets: bool = True
) -> DataFrame:
    """Apply the dashboard's language and retweet filters."""
    return filter_retweets(select_languages(tweets, langs), include_retweets)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike `dropna`, this is pushed down to the Parquet scan."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df


def filter_has_hashtags(tweets: DataFrame) -> DataFrame:
    """Keep rows with a non-null hashtag array, including empty arrays."""
    return filter_not_null(tweets, "hashtags")


def filter_has_location(tweets: DataFrame) -> DataFrame:
    """Keep rows with a non-null `user_location`. The value is not validated."""
    return filter_not_null(tweets, "user_location")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, columns: Sequence[str]
) -> DataFrame:
    """Return the keys and `columns` of the latest row per key. Partial aggregation drops duplicates before the shuffle."""
    return (
        df.groupBy(*keys)
        .agg(max_by(struct(*columns), order_by).alias("row"))
        .select(*keys, "row.*")
    )


def latest_tweets(stored_tweets: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by `tweet_id`, keeping the given columns of the latest version. Rows with a null id are dropped."""
    return get_latest_per_key(
        filter_not_null(stored_tweets, "tweet_id"), ["tweet_id"], "store_id", columns
    )
