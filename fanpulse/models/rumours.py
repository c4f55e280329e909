"""Detect rumours among widely retweeted claims using text and propagation features.

A logistic regression is trained on fact-check labels. The propagation features follow Vosoughi et al. (2018):
cascade depth, speed and reach beyond the author's followers. Word-level rumour signals are learned from the
claims themselves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    percentile_approx,
    when,
)

from fanpulse.functions.text import has_link, lower_text, strip_markup, word_tokens
from fanpulse.functions.times import SECONDS_PER_HOUR, seconds_between
from fanpulse.graph.cascades import find_roots
from fanpulse.models.training import (
    ModelResult,
    area_under_roc,
    fit_logistic_regression,
    log_size,
    report,
    share,
)
from fanpulse.operators.figures import kpi_agg
from fanpulse.operators.selection import is_retweet, latest_tweets
from fanpulse.operators.skew import skew_join
from fanpulse.scratch import materialize, materialize_with_metrics

# Smoothing prior: a word's score gets half weight once the word has appeared in this many labelled claims.
WORD_PRIOR_CLAIMS = 20
REG_PARAM = 0.01


def detect_rumours(
    stored: DataFrame, labels: DataFrame, min_retweets: int = 5
) -> ModelResult:
    """Return features and a `rumour_score` for each original tweet whose cascade has at least `min_retweets` retweets.

    The score is the rumour probability from a model fitted on the train fold of `labels`; `is_likely_rumour` is true
    above 0.5. If the train fold lacks either class, all claims get the same score. The reported quality is ROC AUC
    on the test fold.
    """
    claims = _extract_claims(stored, min_retweets)
    train_label = when(col("fold") == "train", col("is_rumour"))
    labelled, metrics = materialize_with_metrics(
        claims.join(labels, "tweet_id", "left"), usual=share(train_label)
    )
    features_df = materialize(
        labelled.join(
            _score_wording(labelled, train_label, metrics["usual"] or 0.0), "tweet_id"
        )
    )
    scored = features_df.withColumn(
        "rumour_score",
        fit_logistic_regression(
            features_df, _build_claim_features(), train_label, REG_PARAM
        ),
    )
    auc = area_under_roc(
        scored.filter(col("fold") == "test"), col("rumour_score"), col("is_rumour")
    )
    predictions = scored.withColumn("is_likely_rumour", col("rumour_score") > 0.5).drop(
        "is_rumour", "fold"
    )
    return report(predictions, "area under the curve for rumours on the test fold", auc)


def _build_claim_features() -> list[Column]:
    log_scaled = map(
        log_size, ("retweets", "users", "followers", "max_depth", "median_delay")
    )
    unscaled = map(col, ("relayed_share", "first_hour_share", "wording_score"))
    return [
        *log_scaled,
        *unscaled,
        has_link("text"),
        strip_markup("text").contains("?"),
        strip_markup("text").contains("!"),
    ]


def _score_wording(claims: DataFrame, label: Column, base_rate: float) -> DataFrame:
    """Compute each claim's `wording_score`: the sum of its words' smoothed target encodings, centred on `base_rate`."""
    words = explode_outer(array_distinct(word_tokens(lower_text(strip_markup("text")))))
    residual = coalesce(label.cast("double") - base_rate, lit(0.0))
    tokens = claims.select(
        "tweet_id",
        words.alias("word"),
        residual.alias("own"),
        label.isNotNull().alias("checked"),
    )
    word_stats = tokens.groupBy("word").agg(
        F.sum("own").alias("surprise"), count_if("checked").alias("claims")
    )
    # Leave out the claim's own label, or target leakage would make the regression overweight this feature.
    encoding = (col("surprise") - col("own")) / (
        col("claims") - col("checked").cast("int") + WORD_PRIOR_CLAIMS
    )
    score = coalesce(F.sum(encoding), lit(0.0)).alias("wording_score")
    return (
        skew_join(tokens, word_stats, ["word"], "left").groupBy("tweet_id").agg(score)
    )


def _extract_claims(stored: DataFrame, min_retweets: int) -> DataFrame:
    """Return widely retweeted original tweets with the size, depth and speed of their cascades."""
    tweets = latest_tweets(stored, "user_handle", "created_ts", "is_retweet_id")
    retweets = tweets.filter(is_retweet()).withColumnRenamed(
        "is_retweet_id", "ancestor"
    )
    resolved_retweets = find_roots(retweets).filter("done")
    post_times = tweets.select(
        col("tweet_id").alias("ancestor"), col("created_ts").alias("posted_ts")
    )
    delay = seconds_between("posted_ts", "created_ts")
    cascades = (
        skew_join(resolved_retweets, post_times, ["ancestor"])
        .groupBy(col("ancestor").alias("tweet_id"))
        .agg(
            count("*").alias("retweets"),
            kpi_agg("users"),
            F.max("depth").alias("max_depth"),
            share(col("depth") > 1).alias("relayed_share"),
            share(delay <= SECONDS_PER_HOUR).alias("first_hour_share"),
            percentile_approx(delay, 0.5).alias("median_delay"),
        )
        .filter(col("retweets") >= min_retweets)
    )
    # Few tweets are widely retweeted, so join first and deduplicate only the matching rows by tweet id.
    claim_cols = ["user_handle", "followers", "lang", "text"]
    tweet_versions = skew_join(
        stored.select("store_id", "tweet_id", *claim_cols),
        materialize(cascades),
        ["tweet_id"],
    )
    return latest_tweets(
        tweet_versions, *claim_cols, *cascades.drop("tweet_id").columns
    )
