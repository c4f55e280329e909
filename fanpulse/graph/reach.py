"""Temporal reachability in the retweet graph: users can only forward news once it has reached them."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fanpulse.functions.ordering import top_label_by_score
from fanpulse.operators.retweets import build_retweet_links
from fanpulse.operators.selection import filter_not_null
from fanpulse.operators.skew import SkewedKeys, skew_join
from fanpulse.scratch import RollingCheckpoints, materialize

HOPS_PER_PRUNING = 16


def earliest_arrivals(links: DataFrame, origin: str | None) -> DataFrame:
    """Return the nodes reachable from `origin` along paths with non-decreasing edge `time`.

    The frontier at hop k holds the nodes reached earlier in k hops than in fewer, and only their edges are expanded.
    A node's first frontier therefore gives its minimum `hops`, and its last gives its earliest `reached_ts`.
    Periodically, edges that can no longer improve an arrival time are pruned, along with older frontiers.
    """
    target_node = col("target").alias("node")
    earliest_arrival = F.min("time").alias("reached_ts")
    frontier = (
        links.filter(col("node") == lit(origin))
        .groupBy(target_node)
        .agg(earliest_arrival)
    )
    link_checkpoints = RollingCheckpoints()
    frontier_checkpoints = RollingCheckpoints(keep=HOPS_PER_PRUNING)
    skewed_keys = SkewedKeys(links, ["node"])
    links = _by_sender(links.filter(col("target") != lit(origin)), link_checkpoints)
    merged_frontiers, recent_frontiers = [], []
    for hops in count(1):
        with_hops = frontier.withColumn("hops", lit(hops).cast("long"))
        frontier, node_bounds = frontier_checkpoints.save(
            with_hops, first=F.min("node"), last=F.max("node")
        )
        recent_frontiers.append(frontier)
        if node_bounds["first"] is None:
            return _merge_frontiers([*merged_frontiers, *recent_frontiers])
        if len(recent_frontiers) == HOPS_PER_PRUNING:
            merged_frontiers, recent_frontiers = [
                *merged_frontiers,
                materialize(_merge_frontiers(recent_frontiers)),
            ], []
            with_known_ts = skew_join(
                links,
                merged_frontiers[-1].toDF("target", "known_ts", "hops"),
                ["target"],
                "left",
            )
            remaining_links = with_known_ts.filter(
                "known_ts is null or time < known_ts"
            ).select(*links.columns)
            links = _by_sender(remaining_links, link_checkpoints)

        links_in_range = links.filter(
            col("node").between(node_bounds["first"], node_bounds["last"])
        )
        outgoing_links = skew_join(
            links_in_range, frontier, ["node"], heavy=skewed_keys
        )
        candidates = outgoing_links.filter(col("time") >= col("reached_ts")).select(
            target_node, "time"
        )
        known_arrivals = (
            previous.select("node", col("reached_ts").alias("known_ts"))
            for previous in recent_frontiers
        )
        all_arrivals = reduce(
            lambda acc, df: acc.unionByName(df, True),
            known_arrivals,
            candidates.withColumn("known_ts", lit(None)),
        )
        with_known_ts = all_arrivals.groupBy("node").agg(
            earliest_arrival, F.min("known_ts").alias("known_ts")
        )
        frontier = with_known_ts.filter(
            "known_ts is null or reached_ts < known_ts"
        ).drop("known_ts")


def _by_sender(links: DataFrame, tables: RollingCheckpoints) -> DataFrame:
    """Checkpoint edges sorted by source node, so a range filter for a narrow frontier can skip most of the data."""
    return tables.save(
        links.repartitionByRange("node", "target").sortWithinPartitions("node")
    )[0]


def _merge_frontiers(frontiers: list[DataFrame]) -> DataFrame:
    aggregations = (F.min(name).alias(name) for name in ("reached_ts", "hops"))
    return reduce(DataFrame.union, frontiers).groupBy("node").agg(*aggregations)


def rumour_reach(tweets: DataFrame, origin: str | None = None) -> DataFrame:
    """Return the users a rumour could reach, with their earliest arrival time and minimum hop count.

    `origin` defaults to the most retweeted author.
    """
    retweets = filter_not_null(build_retweet_links(tweets), "created_ts")
    links = materialize(
        retweets.select("author", "retweeter", "created_ts").toDF(
            "node", "target", "time"
        )
    )
    if origin is None:
        origin = (
            links.groupBy("node")
            .count()
            .agg(top_label_by_score("node", "count"))
            .first()[0]
        )
    return earliest_arrivals(links, origin).select(
        col("node").alias("user_handle"),
        lit(origin).cast("string").alias("origin"),
        "reached_ts",
        "hops",
    )
