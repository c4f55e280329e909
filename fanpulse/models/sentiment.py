"""Tweet sentiment classification: naive Bayes with chi-squared feature selection, trained on manual labels.

Term weights stay in a DataFrame, so there is no limit on vocabulary size.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_union,
    col,
    concat_ws,
    count_if,
    explode,
    explode_outer,
    greatest,
    lit,
    log,
    log1p,
    regexp_extract_all,
    struct,
    try_divide,
)

from fanpulse.functions.labels import total
from fanpulse.functions.text import URL_PREFIX_PATTERN, WORD, lower_text
from fanpulse.models.training import ModelResult, report, share
from fanpulse.operators.figures import kpi_agg
from fanpulse.operators.places import count_by_host_city, filter_host_city_tweets
from fanpulse.operators.selection import filter_retweets, latest_tweets
from fanpulse.operators.skew import skew_join
from fanpulse.scratch import materialize_with_metrics

SENTIMENTS = ("negative", "neutral", "positive")
# Captures words, hashtags, emoji and other symbols. URLs and mentions are matched only so that they are skipped.
TERM_PATTERN = rf"(?U){URL_PREFIX_PATTERN}\S+|@{WORD}|(#?{WORD}|\p{{So}})"
# Weights are fixed-point integers in this unit, so that their sums do not depend on aggregation order.
WEIGHT_UNIT = 1e-9
# Chi-squared critical value at p = 0.05 for three classes (two degrees of freedom).
MIN_CHI_SQUARED = 5.99

Predictor = Callable[[DataFrame], DataFrame]


def _extract_terms() -> Column:
    """Return a tweet's distinct terms plus a language token.

    Terms are shared across languages, so weights learned for emoji and loanwords apply to all of them.
    """
    words = array_remove(
        regexp_extract_all(lower_text("text"), lit(TERM_PATTERN), 1), ""
    )
    return array_union(words, array(concat_ws(":", lit("lang"), "lang")))


def _fit_naive_bayes(train_df: DataFrame, class_counts: Mapping[str, int]) -> Predictor:
    """Fit Bernoulli naive Bayes. The returned predictor drops `text`, so its input rows must be unique without it."""
    if len(class_counts) < 2:
        return lambda tweets: tweets.drop("text").withColumn(
            "predicted", lit(next(iter(class_counts), "neutral"))
        )

    def chi_squared_component(sentiment: str) -> Column:
        expected = sum(map(col, class_counts)) * (
            class_counts[sentiment] / sum(class_counts.values())
        )
        return (col(sentiment) - expected) ** 2 / expected

    def term_prob(sentiment: str) -> Column:
        return (col(sentiment) + 1) / (class_counts[sentiment] + 2)

    terms = train_df.select("sentiment", explode(_extract_terms()).alias("term"))
    counts = terms.groupBy("term").agg(
        *(count_if(col("sentiment") == name).alias(name) for name in class_counts)
    )
    selected_terms, absent_log_probs = materialize_with_metrics(
        counts.filter(sum(map(chi_squared_component, class_counts)) >= MIN_CHI_SQUARED),
        **{name: F.sum(log1p(-term_prob(name))) for name in class_counts},
    )
    log_odds = (
        (log(term_prob(name) / (1 - term_prob(name))) / WEIGHT_UNIT)
        .cast("long")
        .alias(name)
        for name in class_counts
    )
    weights = selected_terms.select("term", *log_odds)

    def score_class(name: str) -> Column:
        intercept = round(
            (math.log(class_counts[name]) + (absent_log_probs[name] or 0)) / WEIGHT_UNIT
        )
        return struct(
            (total(name) + intercept).alias("likelihood"), lit(name).alias("sentiment")
        )

    def predict(tweets: DataFrame) -> DataFrame:
        key_cols = tweets.drop("text").columns
        weighted = skew_join(
            tweets.select(*key_cols, explode_outer(_extract_terms()).alias("term")),
            weights,
            ["term"],
            "left",
        )
        return weighted.groupBy(*key_cols).agg(
            greatest(*map(score_class, class_counts))["sentiment"].alias("predicted")
        )

    return predict


def train_sentiment(
    stored: DataFrame, labels: DataFrame
) -> tuple[Predictor, float | None]:
    """Fit on the train fold. Return a predictor that replaces `text` with `predicted`, and its test accuracy."""
    sentiment = col("sentiment")
    is_training = col("fold") == "train"
    # Few tweets are labelled, so join first and deduplicate only the matching rows by tweet id.
    texts = stored.select("store_id", "tweet_id", "text", "lang")
    tweet_versions = skew_join(
        texts, labels.filter(sentiment.isin(*SENTIMENTS)), ["tweet_id"]
    )
    labelled, class_counts = materialize_with_metrics(
        latest_tweets(tweet_versions, "text", "lang", "sentiment", "fold"),
        **{name: count_if(is_training & (sentiment == name)) for name in SENTIMENTS},
    )
    predict = _fit_naive_bayes(
        labelled.filter(is_training),
        {name: class_counts[name] for name in SENTIMENTS if class_counts[name]},
    )
    test_predictions = predict(labelled.filter(col("fold") == "test"))
    return (
        predict,
        test_predictions.agg(share(col("predicted") == sentiment)).first()[0],
    )


def predict_tweet_sentiment(stored: DataFrame, labels: DataFrame) -> ModelResult:
    """Classify every tweet as negative, neutral or positive using only its text and language."""
    predict, accuracy = train_sentiment(stored, labels)
    # Classify before deduplicating to avoid shuffling the text column.
    predictions = predict(stored.select("store_id", "tweet_id", "lang", "text"))
    return report(
        latest_tweets(predictions, "lang", "predicted"),
        "sentiment accuracy on the test fold",
        accuracy,
    )


def host_city_sentiment(
    stored: DataFrame, labels: DataFrame, cities: DataFrame
) -> ModelResult:
    """Count each host city's original tweets by predicted sentiment, and add net sentiment (`mood`) from -1 to 1."""
    predict, accuracy = train_sentiment(stored, labels)
    originals = filter_retweets(
        latest_tweets(stored, "text", "lang", "user_location", "is_retweet_id"),
        include=False,
    )
    class_aggs = (count_if(col("predicted") == name).alias(name) for name in SENTIMENTS)
    counts = count_by_host_city(
        predict(filter_host_city_tweets(originals, cities)),
        cities,
        kpi_agg("tweets"),
        *class_aggs,
    )
    net_sentiment = try_divide(col("positive") - col("negative"), "tweets")
    return report(
        counts.withColumn("mood", net_sentiment),
        "sentiment accuracy on the test fold",
        accuracy,
    )
