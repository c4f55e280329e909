"""Usage metrics for the client applications that tweets are sent from."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from fanpulse.functions.labels import percent, source_label
from fanpulse.operators.cleaning import INGEST_LANGUAGES
from fanpulse.operators.figures import kpi_agg, with_percent_of_total
from fanpulse.operators.ranking import top_k
from fanpulse.operators.selection import is_retweet

PIE_SOURCES = 8
TOP_SOURCES = 10


def count_by_source(tweets: DataFrame) -> DataFrame:
    """Count rows per client. Pre-aggregates by raw `source` so each distinct HTML anchor is parsed only once."""
    raw_counts = tweets.groupBy("source").count()
    return raw_counts.groupBy(source_label("source").alias("source_clean")).agg(
        F.sum("count").alias("n")
    )


def get_top_sources(tweets: DataFrame, k: int = PIE_SOURCES) -> DataFrame:
    """Return the top `k` clients for a pie chart, with percentages relative to those `k` only."""
    top_sources = top_k(count_by_source(tweets), "source_clean", k)
    return top_k(
        top_sources.withColumn(
            "pct", percent("n", F.sum("n").over(Window.partitionBy()))
        ),
        "source_clean",
        k,
    )


def compute_source_share(tweets: DataFrame, k: int = TOP_SOURCES) -> DataFrame:
    """Return the top `k` clients with their percentage of all tweets."""
    return top_k(
        with_percent_of_total(count_by_source(tweets), tweets), "source_clean", k
    )


def compute_source_mix_by_language(
    tweets: DataFrame, langs: Sequence[str] = INGEST_LANGUAGES
) -> DataFrame:
    """Compute each client's tweet count per language in `langs`, total tweets, users and retweet percentage."""
    return tweets.groupBy(source_label("source").alias("source_clean")).agg(
        *(count_if(col("lang") == lang).alias(f"{lang}_tweets") for lang in langs),
        kpi_agg("tweets"),
        kpi_agg("users"),
        percent(count_if(is_retweet()), count("*")).alias("retweet_pct"),
    )
