"""Near-duplicate vector detection using a forest of random-projection spill trees.

Each tree node splits on the sign of a random projection, and vectors near the hyperplane go to both children. Vectors
are compared only within a leaf. The hyperplanes are data-independent, so the probability that a pair shares a leaf
depends only on its angle, and the forest is sized to just reach the target recall at the similarity threshold.

A large cluster of near-duplicates causes oversized leaves in every tree. Vectors within half the threshold angle of
the same pivot are all linked to each other, so they are counted as a clique and compared only with vectors outside it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.batches import (
    group_starts,
    map_groups,
    prepare_workers,
    slice_by_size,
)
from spokeflow.llm.columns import digest
from spokeflow.llm.components import assign_component_ids, union_edges
from spokeflow.sources.scratch import checkpointed, materialize_lookup

DIRECTIONS = 2048
COMPONENTS_PER_STEP = 1 << 18
ROWS_PER_BATCH = 5_000
TILE = ("leaf", "dimensions", "low_block", "high_block")


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


@lru_cache(maxsize=2)
def _random_directions(seed: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal(
        (DIRECTIONS, dimensions), np.float32
    )


def _to_matrix_with_norms(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert equal-length vectors to a float64 matrix and row norms, scaled by powers of two to prevent overflow."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


@dataclass(frozen=True)
class Forest:
    """A forest of implicit spill trees: each node's id determines its projection direction and its child ids."""

    trees: int
    depth: int
    spill: float
    seed: int = 0

    @classmethod
    def sized(
        cls,
        n_vectors: int,
        leaf_size: int,
        threshold: float,
        recall: float,
        spill: float,
    ) -> "Forest":
        """Return the smallest forest with leaves of about `leaf_size` that achieves `recall` for pairs at `threshold`.

        A pair's projections are a midpoint plus and minus an offset, which are independent normal variables. A
        hyperplane separates the pair if the offset exceeds the midpoint's distance from the hyperplane plus `spill`.
        """
        midpoints = np.linspace(0, 6, 601) + 0.005
        margins = (midpoints * math.sqrt((1 + threshold) / 2) + spill) / math.sqrt(
            1 - threshold
        )
        split_prob = np.average(
            [math.erfc(margin) for margin in margins],
            weights=np.exp(-(midpoints**2) / 2),
        )
        shrink_factor = 2 / (1 + math.erf(spill / math.sqrt(2)))
        depth = max(
            1, math.ceil(math.log(max(n_vectors, 1) / leaf_size, shrink_factor))
        )
        miss_prob = max(1 - (1 - split_prob) ** depth, 1e-12)
        return cls(math.ceil(math.log(1 - recall, miss_prob)), depth, spill)

    def leaves(self, vectors: pa.Array) -> pa.Array:
        """Return the sorted leaf ids for each vector."""
        lengths = pc.list_value_length(vectors).to_numpy()
        assignments = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for length in np.unique(lengths).tolist():
            group_rows = np.flatnonzero(lengths == length)
            for rows in (
                group_rows[span]
                for span in slice_by_size(lengths[group_rows], COMPONENTS_PER_STEP)
            ):
                matrix, norms = _to_matrix_with_norms(vectors.take(rows))
                unit_vectors = (matrix / norms[:, None]).astype(np.float32)
                tree_assignments = (
                    self._descend(unit_vectors, tree) for tree in range(self.trees)
                )
                assignments += [
                    (rows[indices], leaves) for indices, leaves in tree_assignments
                ]
        indices, leaves = (np.concatenate(arrays) for arrays in zip(*assignments))
        order = np.lexsort([leaves, indices])
        return pa.ListArray.from_arrays(
            np.searchsorted(indices[order], np.arange(len(vectors) + 1)), leaves[order]
        )

    def _descend(
        self, unit_vectors: np.ndarray, tree: int
    ) -> tuple[np.ndarray, np.ndarray]:
        directions = _random_directions(self.seed, unit_vectors.shape[1])
        rows = np.arange(len(unit_vectors))
        nodes = _splitmix64(np.full(len(unit_vectors), tree, np.uint64))
        for _ in range(self.depth):
            projections = np.einsum(
                "ij,ij->i", unit_vectors[rows], directions[nodes % DIRECTIONS]
            )
            left = projections <= self.spill
            right = projections > -self.spill
            rows = np.r_[rows[left], rows[right]]
            nodes = _splitmix64(np.r_[nodes[left], ~nodes[right]])
        return rows, nodes.view(np.int64)


def _have_common_leaf(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return a boolean matrix whose entry (i, j) is true if the leaf lists `left[i]` and `right[j]` overlap."""
    common_leaves = pa.array(np.intersect1d(left.flatten(), right.flatten()))

    def build_incidence_matrix(leaf_lists: pa.Array) -> np.ndarray:
        leaf_indices = (
            pc.index_in(leaf_lists.flatten(), common_leaves)
            .fill_null(len(common_leaves))
            .to_numpy()
        )
        matrix = np.zeros((len(leaf_lists), len(common_leaves) + 1), np.float32)
        matrix[pc.list_parent_indices(leaf_lists).to_numpy(), leaf_indices] = 1
        return matrix[:, :-1]

    return build_incidence_matrix(left) @ build_incidence_matrix(right).T > 0


def _compare_tiles(
    members: pa.RecordBatch, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the number of new links and the union-find root for each linked vector in each tile.

    A pair is counted only in its first common leaf, so counts can be summed without a shuffle to deduplicate pairs.
    """
    for start, end in pairwise([*group_starts(members, TILE).tolist(), len(members)]):
        tile = members[start:end]
        matrix, norms = _to_matrix_with_norms(tile["embedding"])
        left, right = (
            np.flatnonzero(pc.equal(tile["block"], tile[side]))
            for side in ("low_block", "high_block")
        )
        linked = (
            matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
            >= threshold
        )
        cliques = tile["clique"].to_numpy()
        linked &= cliques[left, None] != cliques[right]
        if tile["low_block"][0] == tile["high_block"][0]:
            linked = np.triu(linked, 1)
        if not linked.any():
            continue
        row_mask = linked.any(axis=1)
        col_mask = linked.any(axis=0)
        left, right = left[row_mask], right[col_mask]
        linked = linked[row_mask][:, col_mask] & ~_have_common_leaf(
            tile["earlier"].take(left), tile["earlier"].take(right)
        )

        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        n_links[left] += linked @ copies[right]
        n_links[right] += copies[left] @ linked
        union_edges(
            roots,
            *(side[indices] for side, indices in zip((left, right), linked.nonzero())),
        )
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "n_links": n_links}
        ).filter(n_links > 0)


def _assign_leaves(nodes: DataFrame, forest: Forest) -> DataFrame:
    """Return one row per vector and `leaf`, with the vector's preceding leaf ids in `earlier`."""
    prepare_workers(nodes.sparkSession)

    @F.arrow_udf("array<long>")
    def find_leaves(vectors: pa.Array) -> pa.Array:
        return forest.leaves(vectors)

    with_leaves = checkpointed(
        nodes.select(
            "node", "copies", "embedding", find_leaves("embedding").alias("leaves")
        )
    )
    members = with_leaves.select("*", F.posexplode("leaves").alias("place", "leaf"))
    return members.select(
        "leaf",
        "node",
        "copies",
        "embedding",
        F.slice("leaves", 1, F.col("place")).alias("earlier"),
    )


def _is_definitely_similar(
    vector_a: Column, vector_b: Column, min_cosine: float
) -> Column:
    """Check that cosine similarity exceeds `min_cosine`, rejecting cases at risk of rounding, overflow or underflow."""

    def dot(left: Column, right: Column) -> Column:
        return F.aggregate(
            F.zip_with(left, right, lambda a, b: a.cast("double") * b),
            F.lit(0.0),
            lambda a, b: a + b,
        )

    squared_norms = dot(vector_a, vector_a), dot(vector_b, vector_b)
    in_range = F.least(
        *(squared_norm.between(1e-100, 1e100) for squared_norm in squared_norms)
    )
    return in_range & (
        dot(vector_a, vector_b)
        > (min_cosine + 1e-9) * F.sqrt(squared_norms[0] * squared_norms[1])
    )


def _find_cliques(members: DataFrame, threshold: float, block_size: int) -> DataFrame:
    """Assign each vector near the pivot of one of its oversized leaves to a `clique`, identified by the pivot's id.

    Pivots are chosen by minimum hash, so leaves that contain the same cluster usually choose the same pivot.
    """
    oversized_leaves = (
        members.groupBy("leaf").count().filter(F.col("count") > block_size)
    )
    candidates = members.join(materialize_lookup(oversized_leaves), "leaf", "semi")
    pivots = candidates.groupBy("leaf").agg(
        F.min_by(F.struct("node", "embedding"), F.xxhash64("node")).alias("pivot")
    )
    return materialize_lookup(
        candidates.join(pivots.hint("rebalance"), "leaf")
        .filter(
            _is_definitely_similar(
                F.col("embedding"),
                F.col("pivot.embedding"),
                math.sqrt((1 + threshold) / 2),
            )
        )
        .groupBy("node", "copies")
        .agg(F.min_by("pivot.node", F.xxhash64("pivot.node")).alias("clique"))
    )


def _tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Hash oversized leaves into blocks and pair the blocks as tiles, skipping pairs within a leaf's largest clique."""
    clique_size = F.when(F.col("clique").isNotNull(), F.col("count")).otherwise(0)
    oversized_leaves = (
        members.groupBy("leaf", "clique")
        .count()
        .groupBy("leaf")
        .agg(
            F.max_by("clique", F.struct(clique_size, "clique")).alias("largest"),
            F.ceil(F.max(clique_size) / block_size).alias("clique_blocks"),
            F.ceil((F.sum("count") - F.max(clique_size)) / block_size).alias(
                "plain_blocks"
            ),
        )
        .filter(F.col("clique_blocks") + F.col("plain_blocks") > 1)
    )
    in_largest = F.col("clique") == F.col("largest")
    n_plain = F.col("plain_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(in_largest, n_plain + F.pmod(node_hash, "clique_blocks")).otherwise(
        F.pmod(node_hash, n_plain)
    )
    n_partners = F.when(in_largest, n_plain).otherwise(n_plain + F.col("clique_blocks"))
    return (
        members.join(materialize_lookup(oversized_leaves), "leaf", "left")
        .fillna({"plain_blocks": 1, "clique_blocks": 0})
        .withColumn(
            "partner",
            F.explode(F.when(n_partners > 0, F.sequence(F.lit(0), n_partners - 1))),
        )
        .select(
            *("leaf", "node", "copies", "embedding", "earlier", block.alias("block")),
            F.coalesce("clique", F.bitwise_not("node")).alias("clique"),
            F.size("embedding").alias("dimensions"),
            F.least(block, "partner").alias("low_block"),
            F.greatest(block, "partner").alias("high_block"),
        )
    )


def _build_similarity_edges(
    members: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return (`node`, `root`) edges that span each connected component, with partial `n_links` counts per node."""
    cliques = _find_cliques(members, threshold, block_size)
    tiles = _tiles(members.join(cliques.drop("copies"), "node", "left"), block_size)
    compare = partial(_compare_tiles, threshold=threshold)
    tile_edges = map_groups(
        tiles, TILE, compare, "node long, root long, n_links long", ROWS_PER_BATCH
    )
    sizes = materialize_lookup(
        cliques.groupBy("clique").agg(F.sum("copies").alias("size"))
    )
    return tile_edges.union(
        cliques.join(sizes, "clique").select(
            "node", "clique", F.col("size") - F.col("copies")
        )
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    leaf_size: int = 256,
    spill: float = 0.1,
    block_size: int = 512,
) -> DataFrame:
    """Group near-duplicate `vectors` (`vec_id`, `embedding`) into connected components.

    Returns one row per input row with `vec_id`, `n_links` (the number of other rows directly linked to it),
    `component_id` (the smallest id in its component) and `kept` (whether the row has that id).

    Rows are linked if their double-precision cosine similarity is at least `threshold`. Pairs at the threshold are
    found with probability `recall`, and closer pairs with higher probability. Exact duplicates are always found and
    are processed as a single vector.

    Vectors that are null, empty, all zero, or contain a null or non-finite value are never linked, nor are vectors of
    different lengths. Duplicate rows are preserved and linked to each other. `component_id` is null only if all ids
    in the component are null. Other columns are ignored.
    """
    if not 0 < threshold < 1 or not 0 < recall < 1:
        raise ValueError("threshold and recall must lie between 0 and 1")
    vector = F.col("embedding")
    hashed = vectors.select(
        "vec_id",
        vector,
        F.when(_is_finite_nonzero(vector), digest(vector)).alias("digest"),
    )
    nodes = checkpointed(
        hashed.groupBy("digest")
        .agg(
            F.first(vector).alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumn("node", F.monotonically_increasing_id())
        .filter(F.col("digest").isNotNull())
    )
    members = _assign_leaves(
        nodes, Forest.sized(nodes.count(), leaf_size, threshold, recall, spill)
    )
    edges = checkpointed(_build_similarity_edges(members, threshold, block_size))

    results_by_digest = (
        nodes.join(
            edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(assign_component_ids(nodes, edges.select("node", "root")), "node", "left")
        .select(
            "digest",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "first_id").alias("least"),
        )
    )
    component_id = F.coalesce("least", "vec_id")
    return hashed.join(results_by_digest.hint("rebalance"), "digest", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
