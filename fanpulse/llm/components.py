"""Find connected components in a graph of documents."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    size,
    xxhash64,
)

from fanpulse.llm.tasks import Columns, map_groups
from fanpulse.operators.skew import skew_join
from fanpulse.scratch import RollingCheckpoints

LINKS_PER_GROUP = 1_000_000


def find_component_ids(links: DataFrame) -> DataFrame:
    """Return `doc_id` and `component_id` for each document connected to a smaller id by the two-column `links`.

    Each iteration hash-partitions the edges into groups of bounded size, contracts each group to stars around its
    local minima, and applies pointer jumping. The edge count never grows, and path lengths halve in every iteration.
    Edges are partitioned by their larger endpoint, so the root of a large component does not cause skew.
    """
    links, link_count = links.toDF("doc_id", "component_id"), links.count()
    # Either endpoint may be skewed initially. After one iteration, a document has at most one edge per group.
    partition_keys = ["doc_id", "component_id"]
    checkpoints = RollingCheckpoints()
    while link_count:
        group_count = math.ceil(link_count / LINKS_PER_GROUP)
        partitioned = links.withColumn(
            "group", pmod(xxhash64(*partition_keys), lit(group_count))
        )
        stars, _ = checkpoints.save(
            map_groups(
                partitioned,
                ["group"],
                _contract_to_stars,
                "doc_id long, component_id long",
            )
        )
        if group_count == 1:
            return stars
        parents = (
            stars.groupBy("doc_id")
            .agg(F.min("component_id").alias("next"))
            .toDF("component_id", "next")
        )
        with_grandparents = skew_join(stars, parents, ["component_id"], "left")
        merged = with_grandparents.groupBy("doc_id").agg(
            collect_set(coalesce("next", "component_id")).alias("targets"),
            count("next").alias("moves"),
        )
        merged, metrics = checkpoints.save(
            merged,
            links=F.sum(size("targets")),
            documents=count("*"),
            moves=F.sum("moves"),
        )
        links = merged.select("doc_id", explode("targets").alias("component_id"))
        link_count = metrics["links"]
        if link_count == metrics["documents"] and not metrics["moves"]:
            break
        partition_keys = ["doc_id"]
    return links


def _contract_to_stars(links: pa.Table) -> Columns:
    doc_ids, endpoints = np.unique(
        [links["doc_id"].to_numpy(), links["component_id"].to_numpy()],
        return_inverse=True,
    )
    parents = np.arange(len(doc_ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    is_leaf = parents != np.arange(len(doc_ids))
    return doc_ids[is_leaf], doc_ids[parents[is_leaf]]
