"""Hashtag counts, shares, trends and co-occurrences.

A hashtag is case-sensitive. A tag is a lowercased hashtag, counted at most once per row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    transform,
    unix_date,
)

from fanpulse.functions.labels import percent
from fanpulse.functions.ordering import top_label_by_score
from fanpulse.functions.tags import distinct_tags
from fanpulse.functions.times import utc_date
from fanpulse.operators.figures import with_percent_of_total, row_count
from fanpulse.operators.ranking import top_k, top_k_per_group
from fanpulse.operators.selection import filter_not_null, latest_tweets
from fanpulse.operators.skew import SkewedKeys, skew_join
from fanpulse.scratch import materialize

TOP_HASHTAGS = 15


def explode_hashtags(tweets: DataFrame) -> DataFrame:
    """Return one row per `hashtag` occurrence. A tweet without hashtags yields one row with a null hashtag."""
    return tweets.withColumn("hashtag", explode_outer("hashtags"))


def hashtag_counts(tweets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count occurrences of each hashtag, optionally per group, including repeats within a tweet."""
    return (
        filter_not_null(explode_hashtags(tweets), "hashtag")
        .groupBy(*by, "hashtag")
        .agg(count("*").alias("n"))
    )


def compute_share_of_voice(tweets: DataFrame) -> DataFrame:
    """Compute each hashtag's occurrences per 100 tweets, including tweets without hashtags."""
    return with_percent_of_total(hashtag_counts(tweets), tweets)


def top_hashtags(tweets: DataFrame, k: int = TOP_HASHTAGS) -> DataFrame:
    """Return the top `k` hashtags by share of voice."""
    return top_k(compute_share_of_voice(tweets), "hashtag", k)


def daily_top_hashtags(tweets: DataFrame, k: int = TOP_HASHTAGS) -> DataFrame:
    """Return the top `k` hashtags per day and language, with their share of that group's tweets."""
    group_cols = ["date_only", "lang"]
    dated_tweets = filter_not_null(tweets, "date_only")
    top_counts = top_k_per_group(
        hashtag_counts(dated_tweets, group_cols), group_cols, [desc("n"), "hashtag"], k
    )
    return top_counts.join(
        dated_tweets.groupBy(*group_cols).count(), group_cols
    ).select(*group_cols, "place", "hashtag", "n", percent("n", "count").alias("pct"))


def summarize_hashtag_spellings(stored_tweets: DataFrame) -> DataFrame:
    """Return each tag's distinct tweet count, number of spellings and most common spelling."""
    tweets = latest_tweets(stored_tweets, "hashtags")
    tweet_spellings = tweets.select(
        array_distinct(array_compact("hashtags")).alias("forms")
    )
    occurrences = tweet_spellings.withColumn(
        "tags", transform("forms", lambda spelling: lower(spelling))
    ).select("tags", posexplode("forms").alias("index", "form"))
    # If a tweet spells a tag in several ways, only the first counts towards the tag, to avoid double counting.
    is_first = array_position("tags", get("tags", col("index"))) == col("index") + 1
    spelling_counts = occurrences.groupBy("form").agg(
        count("*").alias("carriers"), count_if(is_first).alias("firsts")
    )
    return (
        spelling_counts.groupBy(lower("form").alias("tag"))
        .agg(
            F.sum("firsts").alias("tweets"),
            count("*").alias("spellings"),
            top_label_by_score("form", "carriers").alias("usual_spelling"),
        )
        .withColumn("pct", percent("tweets", row_count(tweets)))
    )


def trending_hashtags(tweets: DataFrame, k: int = 10, min_tweets: int = 3) -> DataFrame:
    """Return each day's top `k` tags by day-over-day growth. Add-one smoothing allows new tags to be ranked."""
    occurrences = filter_not_null(tweets, "created_ts").select(
        utc_date("created_ts").alias("tweet_day"),
        explode(distinct_tags("hashtags")).alias("tag"),
    )
    previous_day_window = (
        Window.partitionBy("tag").orderBy(unix_date("tweet_day")).rangeBetween(-1, -1)
    )
    n, n_before = col("n"), col("n_before")
    trending_tags = (
        occurrences.groupBy("tweet_day", "tag")
        .agg(count("*").alias("n"))
        .withColumn("n_before", coalesce(F.sum("n").over(previous_day_window), lit(0)))
        .filter((n >= min_tweets) & (n > n_before))
        .withColumn("growth", (n + 1) / (n_before + 1))
    )
    top_tags = top_k_per_group(
        trending_tags, ["tweet_day"], [desc("growth"), desc("n"), "tag"], k
    )
    return top_tags.select("tweet_day", "place", "tag", "n", "n_before", "growth")


def count_tag_cooccurrences(tweets: DataFrame) -> DataFrame:
    """Count the rows containing each pair of tags as `n`, where `tag_a` sorts before `tag_b`.

    Pairs are generated from each tweet's tag array, avoiding a self-join that would be skewed by popular tags.
    Identical arrays, such as those from copies of a viral tweet, are pre-aggregated and expanded only once.
    """
    tag_set_counts = (
        tweets.filter(size("hashtags") > 1)
        .groupBy(sort_array(distinct_tags("hashtags")).alias("tags"))
        .count()
    )
    exploded_tags = tag_set_counts.select(
        "*", posexplode_outer("tags").alias("index", "tag_a")
    )
    pairs = exploded_tags.withColumn(
        "tag_b", explode(F.slice("tags", col("index") + 2, size("tags")))
    )
    return pairs.groupBy("tag_a", "tag_b").agg(F.sum("count").alias("n"))


def compute_hashtag_pairs(tweets: DataFrame) -> DataFrame:
    """Return tag pairs with their `lift`: the ratio of observed co-occurrences to those expected under independence."""
    pairs = materialize(count_tag_cooccurrences(tweets))
    tag_counts = (
        tweets.select(explode(distinct_tags("hashtags")).alias("tag"))
        .groupBy("tag")
        .count()
    )
    enriched_pairs = pairs
    for tag_col, count_col in (("tag_a", "n_a"), ("tag_b", "n_b")):
        enriched_pairs = skew_join(
            enriched_pairs,
            tag_counts.toDF(tag_col, count_col),
            [tag_col],
            heavy=SkewedKeys(pairs, [tag_col]),
        )
    lift = (
        col("n").cast("double")
        * row_count(tweets)
        / (col("n_a").cast("double") * col("n_b"))
    )
    return enriched_pairs.select(
        "tag_a", "tag_b", "n", "n_a", "n_b", lift.alias("lift")
    )
