"""Word frequencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode

from fanpulse.functions.text import (
    Tokenizer,
    may_contain_keyword,
    split_keywords,
    split_on_spaces,
    word_keywords,
)
from fanpulse.operators.ranking import top_k, top_k_per_group
from fanpulse.operators.selection import filter_not_null

TOP_KEYWORDS = 20


def count_keywords(
    tweets: DataFrame, tokenizer: Tokenizer, by: Sequence[str] = ()
) -> DataFrame:
    """Tokenize tweet text and count occurrences of each `word`, optionally per group."""
    raw_tokens = tweets.select(
        *by, explode(split_on_spaces("text")).alias("piece")
    ).filter(may_contain_keyword("piece"))
    words = (
        raw_tokens.groupBy(*by, "piece")
        .count()
        .select(*by, explode(tokenizer("piece")).alias("word"), "count")
    )
    return words.groupBy(*by, "word").agg(F.sum("count").alias("n"))


def count_keywords_split(tweets: DataFrame) -> DataFrame:
    """Count keywords for the overview dashboard: split on whitespace, excluding hashtags and mentions."""
    return count_keywords(tweets, split_keywords)


def count_keywords_regex(tweets: DataFrame) -> DataFrame:
    """Count keywords for the engagement dashboard: match runs of word characters, excluding numbers."""
    return count_keywords(tweets, word_keywords)


def top_keywords(
    tweets: DataFrame, tokenizer: Tokenizer, k: int = TOP_KEYWORDS
) -> DataFrame:
    """Return the `k` most frequent keywords."""
    return top_k(count_keywords(tweets, tokenizer), "word", k)


def daily_distinctive_keywords(tweets: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    """Return the `k` most distinctive words per day and language.

    A word's score is its daily count multiplied by that day's share of its total count in the language.
    """
    group_cols = ["date_only", "lang"]
    scored_words = (
        count_keywords(filter_not_null(tweets, "date_only"), word_keywords, group_cols)
        .withColumn("n_all_days", F.sum("n").over(Window.partitionBy("lang", "word")))
        .withColumn("score", col("n").cast("double") * col("n") / col("n_all_days"))
    )
    top_words = top_k_per_group(scored_words, group_cols, [desc("score"), "word"], k)
    return top_words.select(*group_cols, "place", "word", "n", "n_all_days", "score")
