"""Queries for keyword counts and the individual steps of the whitespace and regex tokenizers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from fanpulse.functions import text
from fanpulse.operators import keywords
from fanpulse.queries.sql import (
    SPLIT_TOKENS_EXPR,
    SPLIT_KEYWORDS_EXPR,
    WORD_KEYWORDS_EXPR,
    lower,
    words,
)
from fanpulse.sources.datasets import read_tweets


def _select_with_store_id(
    spark: SparkSession, data_dir: str, alias: str, expr: Column
) -> DataFrame:
    return read_tweets(spark, data_dir).select("store_id", expr.alias(alias))


def lower_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the text of each stored tweet."""
    return _select_with_store_id(spark, data_dir, "lowered", text.lower_text("text"))


LOWER_TEXT_SQL = f"SELECT store_id, {lower('text')} AS lowered FROM stored_tweets"


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each tweet's lowercased text on whitespace."""
    return _select_with_store_id(
        spark, data_dir, "tokens", text.split_tokens(text.lower_text("text"))
    )


SPLIT_TOKENS_SQL = f"SELECT store_id, {SPLIT_TOKENS_EXPR} AS tokens FROM stored_tweets"


def clean_split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each tweet's keywords using the overview dashboard's whitespace tokenizer and filters."""
    return _select_with_store_id(
        spark, data_dir, "keywords", text.split_keywords("text")
    )


CLEAN_SPLIT_TOKENS_SQL = (
    f"SELECT store_id, {SPLIT_KEYWORDS_EXPR} AS keywords FROM stored_tweets"
)


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each tweet's lowercased text into sequences of word characters."""
    return _select_with_store_id(
        spark, data_dir, "tokens", text.word_tokens(text.lower_text("text"))
    )


WORD_TOKENS_SQL = f"SELECT store_id, {words('text')} AS tokens FROM stored_tweets"


def clean_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each tweet's keywords using the engagement dashboard's regex tokenizer and filters."""
    return _select_with_store_id(
        spark, data_dir, "keywords", text.word_keywords("text")
    )


CLEAN_WORD_TOKENS_SQL = (
    f"SELECT store_id, {WORD_KEYWORDS_EXPR} AS keywords FROM stored_tweets"
)


def keyword_counts_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keyword occurrences using the overview dashboard's whitespace tokenizer and filters."""
    return keywords.count_keywords_split(read_tweets(spark, data_dir))


KEYWORD_COUNTS_SPLIT_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({SPLIT_KEYWORDS_EXPR}) AS word FROM stored_tweets) GROUP BY word"""


def keyword_counts_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keyword occurrences using the engagement dashboard's regex tokenizer and filters."""
    return keywords.count_keywords_regex(read_tweets(spark, data_dir))


KEYWORD_COUNTS_REGEX_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({WORD_KEYWORDS_EXPR}) AS word FROM stored_tweets) GROUP BY word"""


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent keywords for each tokenizer."""
    tweets = read_tweets(spark, data_dir)
    split_counts = keywords.top_keywords(tweets, text.split_keywords).select(
        lit("split").alias("tokenizer"), "*"
    )
    regex_counts = keywords.top_keywords(tweets, text.word_keywords).select(
        lit("regex").alias("tokenizer"), "*"
    )
    return split_counts.union(regex_counts)


TOP_KEYWORDS_SQL = f"""
SELECT 'split' AS tokenizer, * FROM ({KEYWORD_COUNTS_SPLIT_SQL} ORDER BY n DESC, word LIMIT 20)
UNION ALL SELECT 'regex', * FROM ({KEYWORD_COUNTS_REGEX_SQL} ORDER BY n DESC, word LIMIT 20)"""


def daily_distinctive_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most distinctive keywords per day and language."""
    return keywords.daily_distinctive_keywords(read_tweets(spark, data_dir))


DAILY_DISTINCTIVE_KEYWORDS_SQL = f"""
WITH counts AS (
    SELECT date_only, lang, word, count(*) AS n, sum(n) OVER (PARTITION BY lang, word)::BIGINT AS n_all_days
    FROM (SELECT date_only, lang, unnest({WORD_KEYWORDS_EXPR}) AS word FROM stored_tweets WHERE date_only IS NOT NULL)
    GROUP BY date_only, lang, word)
SELECT date_only, lang,
    row_number() OVER (PARTITION BY date_only, lang ORDER BY n * n / n_all_days DESC, word) AS place,
    word, n, n_all_days, n * n / n_all_days AS score
FROM counts QUALIFY place <= 20"""
