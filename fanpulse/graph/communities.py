"""Hashtag community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Edge weights are integers and all sums are exact, so the result does not depend on partitioning.
"""

import logging
import math
from itertools import chain, count, repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from fanpulse.functions.labels import total
from fanpulse.graph.steps import (
    Graph,
    symmetrize_edges,
    resolve_final_labels,
    is_self_loop,
    assign_group_names,
)
from fanpulse.operators.hashtags import count_tag_cooccurrences
from fanpulse.operators.skew import skew_join
from fanpulse.scratch import RollingCheckpoints, materialize_with_metrics

log = logging.getLogger(__name__)

# (resolution, number of sweeps) for the first levels and for all later ones. Simultaneous moves tend to produce
# oversized communities, so the first levels penalise size more than standard modularity does.
FIRST_LEVELS = ((3.0, 6), (1.5, 3))
LATER_LEVELS = (1.0, 2)
# Minimum modularity gains to run another level, or another refinement sweep over the original nodes.
MIN_LEVEL_GAIN = 0.02
MIN_SWEEP_GAIN = 0.01


def find_communities(edges: DataFrame) -> DataFrame:
    """Cluster symmetric edges, returning `node`, `strength`, `group` (the community's first node) and `group_size`."""
    graph = Graph(edges)
    labels, total_weight, base_modularity = _init_singleton_communities(graph)
    if total_weight:
        labels, gain = _refine(
            graph,
            _merge_by_levels(graph, labels, total_weight, base_modularity),
            total_weight,
        )
        log.info("modularity %.3f", base_modularity + gain)
    return assign_group_names(labels).select("node", "strength", "group", "group_size")


def _init_singleton_communities(graph: Graph) -> tuple[DataFrame, int, float]:
    """Assign each node to its own community and return the labels, total edge weight and initial modularity."""
    self_loop_weight = total(when(is_self_loop(), col("weight"))).alias("inner")
    nodes, metrics = materialize_with_metrics(
        graph.links.groupBy("node").agg(
            F.sum("weight").alias("strength"), self_loop_weight
        ),
        weight=total("strength"),
        inner=total("inner"),
        squares=total(
            col("strength").cast("decimal(18)") * col("strength").cast("decimal(18)")
        ),
    )
    total_weight = metrics["weight"]
    modularity = (
        metrics["inner"] / total_weight - int(metrics["squares"]) / total_weight**2
        if total_weight
        else 0.0
    )
    return (
        nodes.select("node", "strength", col("node").alias("label")),
        total_weight,
        modularity,
    )


def _merge_by_levels(
    graph: Graph, nodes: DataFrame, total_weight: int, modularity: float
) -> DataFrame:
    """Alternate local moves and graph contraction until the modularity gain becomes too small.

    Nodes only move into larger communities, which prevents swaps. Levels that do not improve modularity are discarded.
    """
    levels = []
    for resolution, max_sweeps in chain(FIRST_LEVELS, repeat(LATER_LEVELS)):
        labels, checkpoints = nodes, RollingCheckpoints()
        for _ in range(max_sweeps):
            updated = _run_local_moves(
                graph, labels, resolution / total_weight, may_step_down=lit(False)
            )
            labels, metrics = checkpoints.save(updated, moved=F.count("gain"))
            if not metrics["moved"]:
                break
        coarse_graph = Graph(
            graph.contracted(labels)
            .groupBy("node", "target")
            .agg(F.sum("weight").alias("weight"))
        )
        coarse_nodes, _, new_modularity = _init_singleton_communities(coarse_graph)
        gain = new_modularity - modularity
        if gain > 0:
            levels.append(labels)
            graph = coarse_graph
            nodes = coarse_nodes
            modularity = new_modularity
        if resolution == 1 and gain < MIN_LEVEL_GAIN:
            return resolve_final_labels(levels or [nodes])


def _refine(
    graph: Graph, labels: DataFrame, total_weight: int
) -> tuple[DataFrame, float]:
    """Rerun local moves on the original nodes to correct bad early merges, which are common in noisy graphs.

    Returns the best labels found and their modularity gain over singleton communities. To prevent oscillation
    between neighbours, only half of the nodes may move to a smaller community in each sweep.
    """
    exact_sums = {
        name: total(col(name).cast("decimal(28, 6)")) for name in ("hold", "gain")
    }
    best_labels, best_modularity = labels, -math.inf
    # Keep three checkpoints: labels are scored by the next sweep and may be rolled back to the previous one.
    checkpoints = RollingCheckpoints(keep=3)
    for sweep in count():
        updated = _run_local_moves(
            graph,
            labels,
            1 / total_weight,
            may_step_down=xxhash64(lit(sweep), "node") > 0,
        )
        updated, metrics = checkpoints.save(updated, **exact_sums)
        modularity = float(metrics["hold"]) / total_weight
        expected_gain = 2 * float(metrics["gain"]) / total_weight
        if modularity <= best_modularity:
            return best_labels, best_modularity
        if expected_gain < MIN_SWEEP_GAIN:
            return labels, modularity
        best_labels = labels
        best_modularity = modularity
        labels = updated


def _run_local_moves(
    graph: Graph, labels: DataFrame, size_penalty: float, may_step_down: Column
) -> DataFrame:
    """Move each node in parallel to the community with the highest modularity gain, assuming no other node moves.

    A community's score is its edge weight to the node minus `size_penalty` * node strength * community volume.
    `hold` is the current community's score and `gain` is the improvement from moving, or null if the node stays.
    """
    volumes = labels.groupBy("label").agg(F.sum("strength").alias("volume"))
    community = struct("volume", xxhash64("label").alias("lot"), "label")
    assignments = skew_join(labels, volumes, ["label"]).select(
        "node", "strength", community.alias("home")
    )
    candidates = (
        graph.attach(assignments)
        .groupBy(col("target").alias("node"), col("home").alias("offer"))
        .agg(total(when(~is_self_loop(), col("weight"))).alias("ties"))
    )
    current = col("home")
    candidate = col("offer")
    edge_weight = col("ties")
    penalty = col("strength") * size_penalty
    scored_candidate = struct(
        (edge_weight - penalty * candidate["volume"]).alias("pull"),
        candidate.alias("offer"),
    )
    best = F.max(
        when(
            (candidate > current) | (may_step_down & (candidate < current)),
            scored_candidate,
        )
    )
    stay_score = total(when(candidate == current, edge_weight)) - penalty * (
        current["volume"] - col("strength")
    )
    has_gain = best["pull"] > stay_score
    label = when(has_gain, best["offer"]).otherwise(current)["label"]
    return (
        skew_join(candidates, assignments, ["node"], heavy=graph.hubs)
        .groupBy("node", "strength", "home")
        .agg(
            label.alias("label"),
            stay_score.alias("hold"),
            when(has_gain, best["pull"] - stay_score).alias("gain"),
        )
        .drop("home")
    )


def hashtag_communities(tweets: DataFrame) -> DataFrame:
    """Cluster hashtags by co-occurrence, naming each community after its first tag."""
    edges = symmetrize_edges(
        count_tag_cooccurrences(tweets), "tag_a", "tag_b", col("n").alias("weight")
    )
    return find_communities(edges).toDF(
        "tag", "strength", "community", "community_size"
    )
