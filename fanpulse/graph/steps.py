"""Shared graph utilities. Edges run from `node` to `target`; state DataFrames have one row per `node`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, struct

from fanpulse.operators.skew import SkewedKeys, salted_join, skew_join
from fanpulse.scratch import materialize, materialize_with_metrics


def is_self_loop() -> Column:
    """Return whether an edge connects a node to itself."""
    return col("node") == col("target")


class Graph:
    """A materialized edge list and the skewed keys (hubs) that every join on it must salt."""

    def __init__(self, links: DataFrame):
        self.links, metrics = materialize_with_metrics(links, size=count("*"))
        self.size = metrics["size"]
        self.hubs = SkewedKeys(self.links, ["node"])

    def attach(self, nodes: DataFrame) -> DataFrame:
        """Join each edge with the columns of its source node."""
        return skew_join(self.links, nodes, ["node"], heavy=self.hubs)

    def send(self, state: DataFrame) -> DataFrame:
        """Join edges with their source node's state, like `attach` but for chained iterations.

        The iterations reuse one shuffle of the edges, and a shuffle hash join avoids a sort.
        """
        return salted_join(
            self.links, state.hint("shuffle_hash"), ["node"], "inner", self.hubs
        )

    def contracted(self, labels: DataFrame) -> DataFrame:
        """Return the edges of a symmetric graph with both endpoints replaced by their `label`."""
        relabeled_links = (
            self.attach(labels.select("node", "label"))
            .drop("node")
            .withColumnRenamed("label", "node")
        )
        target_labels = labels.select(col("node").alias("target"), "label")
        return (
            skew_join(relabeled_links, target_labels, ["target"], heavy=self.hubs)
            .drop("target")
            .withColumnRenamed("label", "target")
        )


def symmetrize_edges(
    pairs: DataFrame, left_col: str, right_col: str, *columns: Column | str
) -> DataFrame:
    """Return one edge in each direction for every pair."""
    edges = [
        struct(col(source).alias("node"), col(target).alias("target"))
        for source, target in ((left_col, right_col), (right_col, left_col))
    ]
    return pairs.select(inline(array(*edges)), *columns)


def resolve_final_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Return the first level's rows with each `label` resolved through the hierarchy.

    Each level's labels are the nodes of the next level.
    """
    *lower_levels, members = levels
    for level in reversed(lower_levels):
        parent_labels = members.select(
            col("node").alias("label"), col("label").alias("final")
        )
        joined = skew_join(level, parent_labels, ["label"], "left")
        members = joined.withColumn("label", coalesce("final", "label")).drop("final")
    return materialize(members) if lower_levels else members


def assign_group_names(members: DataFrame) -> DataFrame:
    """Add `group`, the smallest node with the same `label`, and `group_size` to each node."""
    groups = members.groupBy("label").agg(
        F.min("node").alias("group"), count("*").alias("group_size")
    )
    return skew_join(members, groups, ["label"])
