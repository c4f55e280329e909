"""Compute user influence in the retweet graph with weighted PageRank.

Dangling nodes distribute their rank uniformly, as teleportation does. Scores are therefore proportional to the
unnormalised mass that solves `mass = 1 + damping * inflow`, and no iteration needs a global sum.

Most users only retweet, so their mass is 1; others are only retweeted, so they affect no other node. Power iteration
runs only on the remaining core subgraph, with numeric ids in place of names.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    stack,
    when,
)

from fanpulse.functions.labels import total
from fanpulse.graph.steps import Graph, is_self_loop
from fanpulse.operators.retweets import build_retweet_links
from fanpulse.operators.skew import SkewedKeys, skew_join
from fanpulse.scratch import RollingCheckpoints, materialize_with_metrics

# `_extrapolate_mass` requires a multiple of the most common cycle lengths.
STEPS_PER_CHECKPOINT = 6
# An inaccurate extrapolation costs about one extra checkpoint, so only extrapolate twice.
EXTRAPOLATE_AFTER_CHECKPOINTS = (4, 8)


def page_rank(
    graph: Graph, damping: float = 0.85, tolerance: float = 0.00099
) -> DataFrame:
    """Return each node's PageRank `score`, with a relative error below `tolerance`, and its `incoming` weight.

    Edges must have a positive `weight` and must not be self-loops.
    """
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError("damping must lie between 0 and 1, and tolerance above 0")
    nodes, metrics = materialize_with_metrics(
        _assign_node_ids(graph.links), size=F.count("*")
    )
    transitions = Graph(_build_transitions(graph, nodes, damping))
    # A score is a mass divided by the total mass, so numerator and denominator each get half of the tolerance.
    core_masses = _run_power_iteration(
        Graph(_build_core_graph(transitions.links)),
        damping,
        tolerance / 2,
        _path_length_bound(metrics["size"], damping),
    )

    contributions = skew_join(
        transitions.links,
        core_masses.select("node", "mass"),
        ["node"],
        "left",
        transitions.hubs,
    ).fillna({"mass": 1.0})
    inflows = contributions.groupBy(col("target").alias("id")).agg(
        _inflow().alias("inflow")
    )
    masses = nodes.join(inflows, "id", "left").withColumn(
        "mass", coalesce(col("inflow") + 1, lit(1.0))
    )
    masses, metrics = materialize_with_metrics(masses, mass=total("mass"))
    return masses.select(
        "node", (col("mass") / metrics["mass"]).alias("score"), "incoming"
    )


def _inflow() -> Column:
    return total(col("share") * col("mass"))


def _assign_node_ids(links: DataFrame) -> DataFrame:
    endpoints = links.select(
        stack(lit(2), "node", lit(True), "target", lit(False)).alias("node", "sends"),
        "weight",
    )
    is_source = col("sends")
    weight = col("weight")
    weighted_degrees = total(when(is_source, weight)).alias("outgoing"), total(
        when(~is_source, weight)
    ).alias("incoming")
    return (
        endpoints.groupBy("node")
        .agg(*weighted_degrees)
        .withColumn("id", monotonically_increasing_id())
    )


def _build_transitions(graph: Graph, nodes: DataFrame, damping: float) -> DataFrame:
    """Return edges between node ids, each with its `share` of the source's mass and core flags for both endpoints."""
    in_core = (col("incoming") > 0) & (col("outgoing") > 0)
    sources = nodes.select("node", "id", "outgoing", in_core.alias("from_core"))
    targets = nodes.select(
        col("node").alias("target"),
        col("id").alias("target_id"),
        in_core.alias("to_core"),
    )
    joined = skew_join(
        graph.attach(sources),
        targets,
        ["target"],
        heavy=SkewedKeys(graph.links, ["target"]),
    )
    share = (col("weight") / col("outgoing") * damping).alias("share")
    return joined.select(
        col("id").alias("node"),
        col("target_id").alias("target"),
        share,
        "from_core",
        "to_core",
    )


def _build_core_graph(transitions: DataFrame) -> DataFrame:
    """Return the core's edges, plus a self-loop per core node holding the `base` mass it receives from outside."""
    edges_to_core = transitions.filter("to_core")
    base_mass = (total(when(~col("from_core"), col("share"))) + 1).alias("base")
    self_loops = (
        edges_to_core.groupBy("target").agg(base_mass).withColumn("node", col("target"))
    )
    return (
        edges_to_core.filter("from_core")
        .select("node", "target", "share")
        .unionByName(self_loops, allowMissingColumns=True)
    )


def _run_power_iteration(
    core: Graph, damping: float, tolerance: float, path_length: float
) -> DataFrame:
    """Compute each core node's `mass`, with a relative error below `tolerance`.

    If the last iteration changed no node by more than `a + b * mass`, no relative error exceeds `a + b * path_length`.
    The second term lets high-mass hubs converge without meeting a tight absolute tolerance.
    """
    mass = F.max("base") + _inflow()
    delta = F.abs(mass - F.max(when(is_self_loop(), col("mass"))))
    aggregations = mass.alias("mass"), delta.alias("change")
    unconverged_count = count_if(
        col("change") > (1 + col("mass") / path_length) * (tolerance / 2)
    )

    masses = core.links.filter(is_self_loop()).select("node", col("base").alias("mass"))
    previous_delta = math.inf
    # Extrapolation reads the last two checkpoints.
    checkpoints = RollingCheckpoints(keep=2)
    for checkpoint_count in count(1):
        previous_masses = masses
        for _ in range(STEPS_PER_CHECKPOINT):
            masses = (
                core.send(masses.select("node", "mass"))
                .groupBy(col("target").alias("node"))
                .agg(*aggregations)
            )
        masses, metrics = checkpoints.save(
            masses, unsettled=unconverged_count, change=total("change")
        )
        if not metrics["unsettled"]:
            return masses
        if checkpoint_count in EXTRAPOLATE_AFTER_CHECKPOINTS:
            masses = _extrapolate_mass(
                previous_masses,
                masses,
                min(metrics["change"] / previous_delta, damping**STEPS_PER_CHECKPOINT),
            )
        previous_delta = metrics["change"]


def _extrapolate_mass(
    previous: DataFrame, current: DataFrame, decay: float
) -> DataFrame:
    """Extrapolate each mass to its limit, assuming its growth shrinks by a factor of `decay` per checkpoint.

    This holds for users who mostly retweet each other, who are also the slowest to converge (Kamvar et al., 2003).
    """
    joined = current.join(previous.select("node", col("mass").alias("before")), "node")
    return joined.select(
        "node", ((col("mass") - col("before") * decay) / (1 - decay)).alias("mass")
    )


def _path_length_bound(node_count: int, damping: float) -> float:
    """Return an upper bound on the mean length, in nodes, of the paths that contribute to any node's mass.

    Paths of k edges contribute at most `node_count * damping ** k`, while every node has a mass of at least 1.
    """
    return 2 + math.log((1 - damping) ** 2 / max(node_count, 1), damping)


def retweet_influence(tweets: DataFrame) -> DataFrame:
    """Return each linked user's influence score and `times_retweeted`. Influence flows from retweeters to authors."""
    endpoints = col("retweeter").alias("node"), col("author").alias("target")
    graph = Graph(
        build_retweet_links(tweets)
        .groupBy(*endpoints)
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(graph).toDF("user_handle", "score", "times_retweeted")
