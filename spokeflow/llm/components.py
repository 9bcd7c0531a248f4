"""Distributed connected components for graphs that need not fit on one machine.

Each task contracts its edges into stars, then a join relabels each star with the smallest known label of its root.
This is the alternating star algorithm of Kiveris et al. (2014), with union-find in place of its small-star step.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.batches import map_groups
from spokeflow.sources.scratch import checkpointed, materialize_lookup

STAR_SCHEMA = "node long, root long"
LINKS_PER_BATCH = 500_000


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges in place into a union-find forest where `roots[i]` is the smallest index connected to i."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _contract_edges(links: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    nodes, endpoints = np.unique(
        np.r_[links["node"].to_numpy(), links["root"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    union_edges(roots, endpoints[: len(links)], endpoints[len(links) :])
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` that has an edge to another node, with the smallest node in its component as `root`.

    `links` is an edge list with non-null `node` and `root` columns. Skew on `root` is safe: that column is only used
    in aggregations with map-side combine and in a join that Spark can split. Runs to convergence with no iteration
    limit.
    """
    while True:
        links = links.filter(F.col("node") != F.col("root"))
        stars = checkpointed(
            map_groups(links, ["node"], _contract_edges, STAR_SCHEMA, LINKS_PER_BATCH)
        )
        labels = checkpointed(
            stars.groupBy("node").agg(
                F.min("root").alias("best"), F.max("root").alias("worst")
            )
        )
        conflicts = labels.filter(F.col("best") != F.col("worst")).select(
            F.col("node").alias("root"), "best"
        )
        if conflicts.count() == 0:
            return labels.select("node", F.col("best").alias("root"))
        links = stars.join(conflicts, "root", "left").select(
            "node", F.coalesce("best", "root").alias("root")
        )


def assign_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Run `connected_components` and add `component_id`, each component's smallest `first_id` in `nodes`."""
    members = connected_components(links)
    component_ids = (
        members.join(nodes, "node")
        .groupBy("root")
        .agg(F.min("first_id").alias("component_id"))
    )
    return members.join(materialize_lookup(component_ids), "root")
