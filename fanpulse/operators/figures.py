"""KPIs and language shares for a selection of tweets. Duplicate deliveries are not removed."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    col,
    count,
    count_distinct,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from fanpulse.functions.labels import language_label, percent, total
from fanpulse.functions.ordering import top_label_by_score
from fanpulse.operators.cleaning import INGEST_LANGUAGES
from fanpulse.operators.selection import is_retweet, select_languages

# The cube has two rows for each subset of its languages, so its size doubles with each additional language.
MAX_CUBE_LANGUAGES = 8


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery, for use in an expression on another DataFrame."""
    return df.agg(count("*")).scalar()


def with_percent_of_total(counts: DataFrame, base_df: DataFrame) -> DataFrame:
    """Add `pct`: each `n` as a percentage of the row count of `base_df`."""
    return counts.withColumn("pct", percent("n", row_count(base_df)))


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def align_counts(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Combine DataFrames of counts by key. Key matching is null-safe, and missing counts default to 0."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return unioned.groupBy(*keys).agg(
        *(total(name).alias(name) for name in unioned.columns if name not in keys)
    )


def kpi_agg(name: str) -> Column:
    """Return the aggregate for a KPI: `tweets`, `users`, `retweets` or `locations`. The result is never null."""
    match name:
        case "tweets":
            return count("*").alias(name)
        case "users":
            return count_distinct("user_handle").alias(name)
        case "retweets":
            return total("retweet_count").alias(name)
        case "locations":
            return count_distinct("user_location").alias(name)
    raise ValueError(f"unknown key figure {name!r}")


def total_tweets(tweets: DataFrame) -> DataFrame:
    """Count all rows."""
    return tweets.agg(kpi_agg("tweets").alias("total_tweets"))


def count_distinct_users(tweets: DataFrame) -> DataFrame:
    """Count distinct user handles."""
    return tweets.agg(kpi_agg("users"))


def total_retweets(tweets: DataFrame) -> DataFrame:
    """Sum all retweet counts."""
    return tweets.agg(kpi_agg("retweets").alias("total_retweets"))


def count_distinct_locations(tweets: DataFrame) -> DataFrame:
    """Count distinct profile locations, without normalizing them."""
    return tweets.agg(kpi_agg("locations"))


def count_by_language(tweets: DataFrame) -> DataFrame:
    """Count rows per language."""
    return select_languages(tweets).groupBy("lang").agg(count("*").alias("n"))


def compute_language_share(tweets: DataFrame) -> DataFrame:
    """Return each language's row count and its percentage of all rows that have a language."""
    return with_percent_of_total(count_by_language(tweets), select_languages(tweets))


def get_dominant_language(tweets: DataFrame) -> DataFrame:
    """Return one row with the label of the most frequent language, or null if there are no tweets."""
    return count_by_language(tweets).agg(
        language_label(top_label_by_score("lang", "n")).alias("dominant_lang")
    )


def get_available_languages(tweets: DataFrame) -> DataFrame:
    """Return the sorted language filter options. The unpartitioned window only processes one row per language."""
    position = row_number().over(Window.orderBy("lang")).cast("long")
    languages = select_languages(tweets).select("lang").distinct()
    return languages.select(
        "lang", position.alias("place"), language_label("lang").alias("label")
    ).orderBy("lang")


def filter_kpi_cube(
    tweets: DataFrame, langs: Sequence[str] = INGEST_LANGUAGES
) -> DataFrame:
    """Compute the KPIs for every combination of the language and retweet filters.

    Each row belongs to one (language, is retweet) cell, and each filter combination is a bitmask of cells.
    Each user and location is aggregated to the mask of the cells it occurs in, so rows are not replicated
    per combination: the combinations are only crossed with a small histogram of masks.
    """
    langs = sorted(set(langs))
    if not 0 < len(langs) <= MAX_CUBE_LANGUAGES:
        raise ValueError(f"the cube takes 1 to {MAX_CUBE_LANGUAGES} languages")
    bit_position = (
        array_position(lit(langs), col("lang")) - 1
    ) * 2 + is_retweet().cast("int")
    tweets_with_mask = select_languages(tweets, langs).withColumn(
        "mask", F.pow(2, bit_position).cast("long")
    )

    def build_mask_histogram(column: str, kpi_name: str) -> DataFrame:
        masks = tweets_with_mask.groupBy(column).agg(bit_or("mask").alias("mask"))
        return masks.groupBy("mask").agg(count(column).alias(kpi_name))

    # The zero mask does not affect totals, but guarantees a row per combination even if there are no tweets.
    facts = tweets.sparkSession.range(1).select(lit(0).alias("mask"))
    for partial_counts in (
        tweets_with_mask.groupBy("mask", "lang").agg(
            kpi_agg("tweets"), kpi_agg("retweets")
        ),
        build_mask_histogram("user_handle", "users"),
        build_mask_histogram("user_location", "locations"),
    ):
        facts = facts.unionByName(partial_counts, allowMissingColumns=True)

    kpi_names = ("tweets", "users", "locations", "retweets")
    matches_filter = col("mask").bitwiseAND(col("cells")) != 0
    by_language = (
        facts.select("*", inline(_filter_combinations(langs)))
        .groupBy("langs", "include_retweets", "lang")
        .agg(
            *(total(when(matches_filter, col(name))).alias(name) for name in kpi_names)
        )
    )
    dominant_lang = when(
        F.max("tweets") > 0, language_label(top_label_by_score("lang", "tweets"))
    )
    return by_language.groupBy("langs", "include_retweets").agg(
        *sums(*kpi_names), dominant_lang.alias("dominant_lang")
    )


def _filter_combinations(langs: list[str]) -> Column:
    def build_combination(
        selected_langs: tuple[str, ...], include_retweets: bool
    ) -> Column:
        cell_mask = sum(
            (0b11 if include_retweets else 0b01) << 2 * langs.index(lang)
            for lang in selected_langs
        )
        return struct(
            lit(",".join(selected_langs)).alias("langs"),
            lit(include_retweets).alias("include_retweets"),
            lit(cell_mask).alias("cells"),
        )

    subsets = (
        subset for size in range(len(langs)) for subset in combinations(langs, size + 1)
    )
    return array(
        *(
            build_combination(subset, include_retweets)
            for subset in subsets
            for include_retweets in (True, False)
        )
    )
