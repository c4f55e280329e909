"""Queries for the retweet graph and tweet propagation."""

from pyspark.sql import DataFrame, SparkSession

from fanpulse.graph import cascades, components, influence, reach
from fanpulse.operators import retweets
from fanpulse.queries.sql import LINKS_CTE, STORED_CTE
from fanpulse.sources.datasets import read_tweets


def retweet_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retweet count, distinct retweeters and median retweet delay for each retweeted tweet."""
    return retweets.retweet_spread(read_tweets(spark, data_dir))


RETWEET_SPREAD_SQL = f"""
WITH {STORED_CTE}
SELECT r.is_retweet_id AS original_id, o.tweet_id IS NOT NULL AS is_stored, o.user_handle AS author,
    count(*) AS retweets, count(DISTINCT r.user_handle) AS users, min(r.created_ts) AS first_ts,
    max(r.created_ts) AS last_ts, median(floor(epoch(r.created_ts)) - floor(epoch(o.created_ts))) AS median_delay
FROM tweets r LEFT JOIN tweets o ON r.is_retweet_id = o.tweet_id WHERE r.is_retweet_id IS NOT NULL GROUP BY ALL"""


def retweet_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retweeter-to-author edge list."""
    return retweets.build_retweet_edges(read_tweets(spark, data_dir))


RETWEET_EDGES_SQL = f"""
WITH {LINKS_CTE},
edges AS (SELECT retweeter, author, count(*) AS retweets, min(created_ts) AS first_ts FROM links GROUP BY ALL)
SELECT *, EXISTS (FROM edges back WHERE back.author = e.retweeter AND back.retweeter = e.author) AS is_mutual
FROM edges e"""


def retweet_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each retweet to the root tweet of its cascade."""
    return cascades.retweet_cascades(read_tweets(spark, data_dir))


RETWEET_CASCADES_SQL = f"""
WITH RECURSIVE {STORED_CTE},
retweets AS (SELECT tweet_id, is_retweet_id AS parent FROM tweets WHERE parent IS NOT NULL),
traced AS (
    SELECT tweet_id, parent AS root_id, 1::BIGINT AS depth
    FROM retweets WHERE parent NOT IN (SELECT tweet_id FROM retweets)
    UNION ALL SELECT r.tweet_id, root_id, depth + 1 FROM retweets r JOIN traced t ON r.parent = t.tweet_id),
sized AS (
    SELECT *, root_id IN (SELECT tweet_id FROM tweets) AS root_stored,
        count(*) OVER (PARTITION BY root_id) AS cascade_size
    FROM traced)
SELECT * EXCLUDE (parent) FROM retweets LEFT JOIN sized USING (tweet_id)"""


def retweet_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's influence, giving more weight to retweets from influential users."""
    return influence.retweet_influence(read_tweets(spark, data_dir))


def retweet_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the retweet graph."""
    return components.retweet_components(read_tweets(spark, data_dir))


def rumour_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users a rumour from the most retweeted author could reach, with earliest arrival and minimum hop count."""
    return reach.rumour_reach(read_tweets(spark, data_dir))
