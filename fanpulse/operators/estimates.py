"""Sketches and samples for when exact results are too expensive. Each keeps fixed-size state per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    spark_partition_id,
    struct,
    unix_date,
    xxhash64,
)

from fanpulse.functions.text import (
    MIN_KEYWORD_LENGTH,
    is_word_keyword,
    lower_text,
    word_tokens,
)
from fanpulse.functions.times import utc_date
from fanpulse.operators.figures import kpi_agg, sums
from fanpulse.operators.ranking import top_k_per_group
from fanpulse.operators.selection import filter_not_null
from fanpulse.scratch import materialize

# 2 ** 14 HyperLogLog registers take 16 KiB and give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
ENGAGEMENT_METRICS = ("retweet_count", "favorite_count", "followers")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Number of salt buckets for two-stage aggregation. Each scan task emits one sketch per language. Merging by salt
# first keeps the final merge small regardless of the number of tasks.
LANES = 1_024


def _partition_salt() -> Column:
    return spark_partition_id() % LANES


def _distinct_sketch(column: str) -> Column:
    # The sketch ignores empty strings, so prefix each value with a character. Nulls stay null.
    return hll_sketch_agg(concat(lit("="), column), HLL_LG_CONFIG_K)


def estimate_daily_audience(tweets: DataFrame) -> DataFrame:
    """Estimate distinct users and locations per day and language. A null key means all days or all languages."""
    sketches = (
        filter_not_null(tweets, "date_only", "lang")
        .groupBy("date_only", "lang")
        .agg(
            kpi_agg("tweets"),
            _distinct_sketch("user_handle").alias("users"),
            _distinct_sketch("user_location").alias("locations"),
        )
    )
    return sketches.cube("date_only", "lang").agg(
        F.sum("tweets").alias("tweets"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("users", "locations")
        ),
    )


def build_daily_user_sketches(tweets: DataFrame) -> DataFrame:
    """Build one row per `tweet_day` with its `tweets` count and an HLL `sketch` of its users."""
    return (
        filter_not_null(tweets, "user_handle", "created_ts")
        .groupBy(utc_date("created_ts").alias("tweet_day"))
        .agg(kpi_agg("tweets"), _distinct_sketch("user_handle").alias("sketch"))
    )


def merge_user_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the tweet counts and user sketches from multiple loads into one row per day."""
    return sketches.groupBy("tweet_day").agg(
        F.sum("tweets").alias("tweets"), hll_union_agg("sketch").alias("sketch")
    )


def estimate_rolling_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct users from one sketch per day."""
    window = Window.orderBy(unix_date("tweet_day"))
    return daily_sketches.select(
        "tweet_day",
        "tweets",
        hll_sketch_estimate("sketch").alias("users_day"),
        hll_sketch_estimate(
            hll_union_agg("sketch").over(window.rangeBetween(-6, 0))
        ).alias("users_7d"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias("users_so_far"),
    )


def estimate_frequent_keywords(
    tweets: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Per language, return every keyword with at least `min_share` of all occurrences, and none below half that."""
    # A frequent-items sketch has a maximum error of 3.5 * total / size, which is under a quarter of `min_share`.
    max_tracked = lit(int(16 / min_share))
    max_reported = lit(int(2 / min_share))
    sketch = call_function("approx_top_k_accumulate", col("word"), max_tracked)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    frequent_items = call_function("approx_top_k_estimate", col("sketch"), max_reported)
    return (
        tweets.select("lang", _partition_salt().alias("lane"), "text")
        .withColumn(
            "word", explode(word_tokens(lower_text("text"), MIN_KEYWORD_LENGTH))
        )
        .filter(is_word_keyword(col("word")))
        .groupBy("lang", "lane")
        .agg(sketch.alias("sketch"), count("*").alias("total_words"))
        .groupBy("lang")
        .agg(merged_sketch.alias("sketch"), *sums("total_words"))
        .select("lang", inline(frequent_items).alias("word", "n"), "total_words")
        .filter(col("n") >= col("total_words") * (min_share * 0.75))
    )


def estimate_engagement_quantiles(
    tweets: DataFrame,
    metrics: Sequence[str] = ENGAGEMENT_METRICS,
    sketch_size: int = 8_192,
) -> DataFrame:
    """Estimate each metric's quantiles per language with KLL sketches. The default size gives ~0.04% rank error."""
    estimates = kll_sketch_get_quantile_bigint("sketch", lit(list(QUANTILES.values())))

    def summarize_metric(metric: str) -> Column:
        sketch = kll_sketch_agg_bigint(metric, sketch_size).alias("sketch")
        return struct(
            lit(metric).alias("metric"),
            count(metric).alias("n"),
            F.max(metric).alias("most"),
            sketch,
        )

    return (
        tweets.select("lang", _partition_salt().alias("lane"), *metrics)
        .groupBy("lang", "lane")
        .agg(array(*map(summarize_metric, metrics)).alias("summaries"))
        .select("lang", inline("summaries"))
        .filter(col("n") > 0)
        .groupBy("lang", "metric")
        .agg(
            *sums("n"),
            F.max("most").alias("max_value"),
            kll_merge_agg_bigint("sketch").alias("sketch"),
        )
        .select(
            "lang",
            "metric",
            "n",
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
            "max_value",
        )
    )


def dashboard_sample(
    tweets: DataFrame, per_stratum: int = 100, seed: int = 0
) -> DataFrame:
    """Return a sample stratified by day and language, where `weight` is the number of rows each row represents.

    The rows with the smallest hashes of `store_id` are selected, so the sample does not depend on input order.
    Sampling runs on ids only; the text of the sampled rows is joined back afterwards.
    """
    ids = tweets.select("store_id", struct("date_only", "lang").alias("stratum"))
    sampled_ids = top_k_per_group(
        ids, ["stratum"], [xxhash64(lit(seed), "store_id"), "store_id"], per_stratum
    )
    weight = (col("count") / least("count", lit(per_stratum))).alias("weight")
    weighted_ids = materialize(
        sampled_ids.join(ids.groupBy("stratum").count(), "stratum").select(
            "store_id", weight
        )
    )
    return tweets.select("store_id", "date_only", "lang", "user_handle", "text").join(
        weighted_ids, "store_id"
    )
