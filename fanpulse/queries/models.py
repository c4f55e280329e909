"""Model queries. Each trains its model and, where labels are available, logs evaluation metrics on held-out data."""

from pyspark.sql import DataFrame, SparkSession

from fanpulse.models import bots, outcomes, popularity, rumours, sentiment, topics
from fanpulse.sources.datasets import read_tables, read_tweets


def tweet_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tweet as negative, neutral or positive."""
    tables = read_tables(spark, data_dir, "stored_tweets", "sentiment_labels")
    return sentiment.predict_tweet_sentiment(*tables).predictions


def host_city_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sentiment of original tweets by host city."""
    tables = read_tables(
        spark, data_dir, "stored_tweets", "sentiment_labels", "host_cities"
    )
    return sentiment.host_city_sentiment(*tables).predictions


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each user is a bot."""
    return bots.score_bots(
        *read_tables(spark, data_dir, "stored_tweets", "account_labels")
    ).predictions


def retweet_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each original tweet from the last 7 days reaches 10 retweets."""
    return popularity.predict_retweet_popularity(
        read_tweets(spark, data_dir)
    ).predictions


def match_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home team's win probability for each knockout match."""
    tables = read_tables(spark, data_dir, "match_results", "countries")
    return outcomes.predict_match_outcomes(*tables).predictions


def tweet_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract 10 topics per language, with their top terms and daily share."""
    return topics.tweet_topics(read_tweets(spark, data_dir))


def rumour_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each widely retweeted claim is a rumour."""
    return rumours.detect_rumours(
        *read_tables(spark, data_dir, "stored_tweets", "rumour_labels")
    ).predictions
