"""Connected components of the user retweet graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, xxhash64

from fanpulse.graph.steps import (
    Graph,
    symmetrize_edges,
    resolve_final_labels,
    is_self_loop,
    assign_group_names,
)
from fanpulse.operators.retweets import build_retweet_links
from fanpulse.scratch import materialize

HOPS_PER_LEVEL = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Find components from symmetric edges, returning `node`, `group` (the component's first node) and `group_size`.

    Each level propagates the label with the smallest hash for a few hops, then contracts nodes that share a
    label. Hashes act as random priorities, so even a long chain shrinks by a constant factor per
    level, and the number of levels is logarithmic.
    """
    graph = Graph(_simplify_with_self_loops(edges))
    levels = []
    while graph.size or not levels:
        levels.append(_propagate_min_labels(graph, len(levels)))
        graph = Graph(_simplify_with_self_loops(graph.contracted(levels[-1])))
    return assign_group_names(resolve_final_labels(levels)).select(
        "node", "group", "group_size"
    )


def _simplify_with_self_loops(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(~is_self_loop())
        .select("node", explode(array("node", "target")).alias("target"))
        .distinct()
    )


def _propagate_min_labels(graph: Graph, level: int) -> DataFrame:
    def select_min_labels(candidates: DataFrame) -> DataFrame:
        min_label = F.min(struct(xxhash64(lit(level), "label"), "label")).getField(
            "label"
        )
        return candidates.groupBy(col("target").alias("node")).agg(
            min_label.alias("label")
        )

    labels = select_min_labels(graph.links.withColumn("label", col("node")))
    for _ in range(HOPS_PER_LEVEL - 1):
        labels = select_min_labels(graph.send(labels))
    return materialize(labels)


def retweet_components(tweets: DataFrame) -> DataFrame:
    """Return each user's `component` in the undirected retweet graph, named after the component's first handle."""
    edges = symmetrize_edges(build_retweet_links(tweets), "retweeter", "author")
    return connected_components(edges).toDF(
        "user_handle", "component", "component_size"
    )
