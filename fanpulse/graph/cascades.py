"""Trace retweet cascades back to their root tweets."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from fanpulse.operators.selection import is_retweet, latest_tweets
from fanpulse.operators.skew import skew_join
from fanpulse.scratch import materialize, materialize_with_metrics


def find_roots(parents: DataFrame) -> DataFrame:
    """Resolve each `tweet_id` to its root, the first `ancestor` in its chain with no row in `parents`.

    Returns the root as `ancestor`, the path length as `depth`, and a `done` flag that is false for paths leading
    into a cycle. Other columns are preserved. Few retweets are themselves retweeted, so only those internal
    nodes are resolved iteratively; the rest need a single join.
    """
    paths = materialize(
        parents.withColumns({"depth": lit(1).cast("long"), "done": lit(False)})
    )
    parent_ids = paths.select(col("ancestor").alias("tweet_id")).distinct()
    internal_paths = paths.select("tweet_id", "ancestor", "depth", "done").join(
        parent_ids, "tweet_id", "left_semi"
    )
    return materialize(
        _extend_paths(paths, _find_roots_by_pointer_jumping(internal_paths))
    )


def _find_roots_by_pointer_jumping(paths: DataFrame) -> DataFrame:
    """Find roots by doubling the length of unresolved paths in each iteration. Resolved paths are not rewritten."""
    pending, metrics = materialize_with_metrics(paths, left=count("*"))
    pending_count, resolved = metrics["left"], []
    while pending_count:
        all_paths = reduce(DataFrame.unionByName, resolved, pending)
        extended, metrics = materialize_with_metrics(
            _extend_paths(pending, all_paths), done=count_if("done")
        )
        resolved.append(extended.filter("done"))
        pending = extended.filter(~col("done"))
        # The pending row closest to a root always resolves. If none did, only paths into cycles remain.
        pending_count = pending_count - metrics["done"] if metrics["done"] else 0
    return reduce(DataFrame.unionByName, resolved, pending)


def _extend_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each path with its ancestor's path from `known_paths`. An ancestor with no match is the root."""
    ancestor_paths = known_paths.select(
        "tweet_id", struct("ancestor", "depth", "done")
    ).toDF("ancestor", "next")
    updates = {
        "ancestor": coalesce("next.ancestor", "ancestor"),
        "depth": col("depth") + coalesce("next.depth", lit(0)),
        "done": coalesce("next.done", lit(True)),
    }
    return (
        skew_join(paths, ancestor_paths, ["ancestor"], "left")
        .withColumns(updates)
        .drop("next")
    )


def retweet_cascades(tweets: DataFrame) -> DataFrame:
    """Return each retweet's root id, depth and cascade size, and whether the root is in the store.

    All of these are null for a retweet whose chain leads into a cycle.
    """
    retweets = latest_tweets(tweets, "is_retweet_id").filter(is_retweet())
    paths = find_roots(retweets.withColumnRenamed("is_retweet_id", "ancestor"))
    resolved = paths.filter("done").select(
        "tweet_id", col("ancestor").alias("root_id"), "depth"
    )
    stored_ids = tweets.select(
        col("tweet_id").alias("root_id"), lit(True).alias("root_stored")
    ).distinct()
    cascades = (
        resolved.groupBy("root_id")
        .agg(count("*").alias("cascade_size"))
        .join(stored_ids, "root_id", "left")
        .fillna({"root_stored": False})
    )
    return (
        skew_join(resolved, cascades, ["root_id"])
        .select("tweet_id", "root_id", "depth", "root_stored", "cascade_size")
        .unionByName(
            paths.filter(~col("done")).select("tweet_id"), allowMissingColumns=True
        )
    )
