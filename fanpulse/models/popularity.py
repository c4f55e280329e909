"""Predict which new tweets will be widely retweeted, using features available at posting time."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    col,
    collect_set,
    cos,
    length,
    lit,
    sin,
    sort_array,
)

from fanpulse.functions.text import has_link
from fanpulse.functions.times import hour_of_day
from fanpulse.models.training import (
    ModelResult,
    area_under_roc,
    fit_logistic_regression,
    log_size,
    report,
)
from fanpulse.operators.selection import filter_retweets, filter_not_null, latest_tweets
from fanpulse.scratch import materialize_with_metrics


def _build_posting_time_features() -> dict[str, Column]:
    hour_angle = hour_of_day("created_ts") * (math.tau / 24)
    return {
        "audience": log_size("followers"),
        "audience_unknown": col("followers").isNull(),
        "tags": log_size(array_size("hashtags")),
        "length": log_size(length("text")),
        "links": has_link("text"),
        "replies": col("text").startswith("@"),
        "clock_x": cos(hour_angle),
        "clock_y": sin(hour_angle),
    }


def predict_retweet_popularity(
    stored: DataFrame, min_retweets: int = 10, test_days: int = 7
) -> ModelResult:
    """Predict the probability (`chance`) that each original tweet of the last `test_days` days reaches `min_retweets`.

    The model is trained on original tweets from all earlier days. Retweet counts in the test period are used only
    for evaluation.
    """
    features = _build_posting_time_features()
    tweets = latest_tweets(
        stored.withColumns(features),
        "date_only",
        "is_retweet_id",
        "retweet_count",
        *features
    )
    test_dates = F.slice(sort_array(collect_set("date_only"), asc=False), 1, test_days)
    originals, metrics = materialize_with_metrics(
        filter_not_null(filter_retweets(tweets, include=False), "date_only"),
        first_new_day=array_min(test_dates),
    )
    is_test = col("date_only") >= lit(metrics["first_new_day"])
    is_popular = col("retweet_count") >= min_retweets

    score = fit_logistic_regression(
        originals.filter(~is_test), [col(name) for name in features], is_popular
    )
    test_df = originals.filter(is_test)
    scores = test_df.select("tweet_id", "date_only", score.alias("chance"))
    return report(
        scores,
        "popularity area under the curve on the new days",
        area_under_roc(test_df, score, is_popular),
    )
