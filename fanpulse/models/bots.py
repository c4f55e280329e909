"""Bot detection from behavioural features. Account names are never used as features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count_if,
    create_map,
    explode,
    floor,
    lit,
    try_divide,
    unix_seconds,
    when,
    xxhash64,
)

from fanpulse.functions.labels import total
from fanpulse.functions.text import has_link
from fanpulse.functions.times import hour_of_day
from fanpulse.models.training import (
    ModelResult,
    area_under_roc,
    fit_logistic_regression,
    log_size,
    report,
    share,
)
from fanpulse.operators.figures import kpi_agg
from fanpulse.operators.selection import filter_not_null, is_retweet
from fanpulse.operators.skew import skew_join
from fanpulse.scratch import materialize

# A text is a cross-user duplicate when at least this many accounts post it, excluding retweets.
MIN_DUPLICATE_TEXT_USERS = 3
QUARTERS_OF_DAY = range(4)


def _build_activity_features(tweets: DataFrame) -> DataFrame:
    """Aggregate each user's tweets into activity features."""
    quarter = floor(hour_of_day("created_ts") / 6)
    return tweets.groupBy("user_handle").agg(
        kpi_agg("tweets"),
        log_size(F.count("*")).alias("volume"),
        log_size(F.max("followers")).alias("following"),
        share(is_retweet()).alias("retweet_share"),
        share(has_link("text")).alias("link_share"),
        share(unix_seconds("created_ts") % 60 == 0).alias("on_the_minute_share"),
        avg(array_size("hashtags")).alias("hashtags_per_tweet"),
        *(
            share(quarter == index).alias(f"quarter_{index}_share")
            for index in QUARTERS_OF_DAY
        ),
    )


def _build_cross_user_features(tweets: DataFrame) -> DataFrame:
    """Build per-user features for client popularity and duplicate texts."""
    original_text_hash = when(~is_retweet() & (col("text") != ""), xxhash64("text"))
    hashes_by_kind = create_map(
        lit("client"), xxhash64("source"), lit("text"), original_text_hash
    )
    join_keys = ["kind", "thing"]
    usage = filter_not_null(
        tweets.select("user_handle", explode(hashes_by_kind).alias(*join_keys)), "thing"
    )
    usage = materialize(usage.groupBy("user_handle", *join_keys).count())
    user_counts = usage.groupBy(*join_keys).agg(F.count("*").alias("crowd"))

    is_text = col("kind") == "text"
    count = col("count")
    original_count = total(when(is_text, count))
    duplicate_count = total(
        when(is_text & (col("crowd") >= MIN_DUPLICATE_TEXT_USERS), count)
    )
    return (
        skew_join(usage, user_counts, join_keys)
        .groupBy("user_handle")
        .agg(
            log_size(F.min(when(~is_text, col("crowd")))).alias("rarest_client_crowd"),
            log_size(duplicate_count).alias("echoes"),
            try_divide(duplicate_count, original_count).alias("echo_share"),
            try_divide(original_count - count_if(is_text), original_count).alias(
                "repeat_share"
            ),
        )
    )


def build_account_features(stored: DataFrame) -> DataFrame:
    """Return one row per `user_handle`, with its `tweets` count followed by the feature columns."""
    tweets = filter_not_null(stored, "user_handle")
    return _build_activity_features(tweets).join(
        _build_cross_user_features(tweets), "user_handle"
    )


def score_bots(stored: DataFrame, labels: DataFrame) -> ModelResult:
    """Fit on the manually labelled train fold and predict a `bot_score` from 0 to 1 for every user."""
    accounts = build_account_features(stored)
    features = [
        col(name) for name in accounts.columns if name not in ("user_handle", "tweets")
    ]
    accounts = materialize(accounts.join(labels, "user_handle", "left"))
    score = fit_logistic_regression(
        accounts.filter(col("fold") == "train"), features, col("is_bot"), penalty=0.01
    )
    auc = area_under_roc(accounts.filter(col("fold") == "test"), score, col("is_bot"))
    scores = accounts.select("user_handle", "tweets", score.alias("bot_score"))
    return report(scores, "bot score area under the curve on the test fold", auc)
