"""Approximate aggregations and samples with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from fanpulse.operators import estimates
from fanpulse.plans.summaries import refresh_user_sketches
from fanpulse.scratch import new_scratch_path
from fanpulse.sources.datasets import read_tweets
from fanpulse.sources.table import LoadId


def approx_daily_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and locations per day and language, with subtotals."""
    return estimates.estimate_daily_audience(read_tweets(spark, data_dir))


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling weekly and cumulative distinct users from stored daily sketches."""
    path = new_scratch_path(spark, "sketches")
    sketches = refresh_user_sketches(
        read_tweets(spark, data_dir), path, LoadId("stored_tweets")
    )
    return estimates.estimate_rolling_users(sketches.read())


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequent keywords per language without counting the full vocabulary."""
    return estimates.estimate_frequent_keywords(read_tweets(spark, data_dir))


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of retweet, favourite and follower counts per language."""
    return estimates.estimate_engagement_quantiles(read_tweets(spark, data_dir))


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted stratified sample of 100 rows per day and language, small enough for a dashboard to load."""
    return estimates.dashboard_sample(read_tweets(spark, data_dir))
