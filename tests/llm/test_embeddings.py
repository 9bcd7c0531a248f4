import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spokeflow.llm import embeddings, queries
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    min_component_ids,
    load_sample_rows,
    canonicalize_rows,
)
from tests.support import sample_dir


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.repartition(3).withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES}
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_with_cosine(rng, vectors, cosine):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + (1 - cosine**2) ** 0.5 * l2_normalize(
        noise - (noise * vectors).sum(1, keepdims=True) * vectors
    )


def brute_force_deduplicate(ids, vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    component_ids = min_component_ids(ids, zip(*np.nonzero(np.triu(adjacency, 1))))
    return [
        (vec_id, int(n) - 1, min_id, vec_id == min_id)
        for vec_id, n, min_id in zip(ids, adjacency.sum(1), component_ids)
    ]


def test_dedup_matches_brute_force_on_duplicates_chains_and_dense_clusters(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(300, 32)))
    near_duplicates = make_vectors_with_cosine(rng, base[:60], 0.93)
    cluster = make_vectors_with_cosine(rng, np.repeat(base[60:61], 250, axis=0), 0.955)
    parts = [
        base,
        near_duplicates,
        make_vectors_with_cosine(rng, near_duplicates, 0.93),
        make_vectors_with_cosine(rng, base[61:99], 0.899),
        cluster,
        *[near_duplicates[:2]] * 40,
    ]
    dense_clusters = make_vectors_with_cosine(
        rng, np.repeat(base[[60, 200, 200]], 120, axis=0), 0.99
    )
    vectors = np.concatenate(
        [*parts, dense_clusters, dense_clusters[::9], 3 * base[99:105]]
    )
    ids = rng.permutation(len(vectors)).tolist()
    vectors_df = make_vectors_df(spark, list(zip(ids, vectors.tolist())))
    actual = embeddings.near_duplicate_vectors(
        vectors_df, recall=1 - 1e-9, leaf_size=32, block_size=64
    ).collect()
    assert canonicalize_rows(actual) == canonicalize_rows(
        brute_force_deduplicate(ids, vectors)
    )


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    original_tiles = embeddings._tiles
    tile_dfs = []
    monkeypatch.setattr(
        embeddings,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    cluster = make_vectors_with_cosine(
        rng, np.repeat(l2_normalize(rng.normal(size=(1, 16))), 3_000, axis=0), 1 - 1e-8
    )
    actual = embeddings.near_duplicate_vectors(
        make_vectors_df(spark, list(enumerate(cluster.tolist())))
    ).collect()
    assert {(row.n_links, row.component_id) for row in actual} == {
        (2_999, 0)
    } and tile_dfs[0].count() < 3_000


@pytest.mark.parametrize("n_vectors", [500, 100_000, 100_000_000])
def test_pairs_at_threshold_share_a_leaf_at_any_scale(n_vectors):
    rng = np.random.default_rng(2)
    left = l2_normalize(rng.normal(size=(1_000, 64)))
    forest = embeddings.Forest.sized(
        n_vectors, leaf_size=256, threshold=0.9, recall=0.99, spill=0.1
    )
    leaves = (
        forest.leaves(pa.array(side.tolist())).to_pylist()
        for side in (left, make_vectors_with_cosine(rng, left, 0.9))
    )
    assert (
        np.mean(
            [
                bool({*left_leaves} & {*right_leaves})
                for left_leaves, right_leaves in zip(*leaves)
            ]
        )
        >= 0.975
    )


def test_dedup_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0])]
    expected = [(i, 0, i, True) for i in (*range(12), 22, 23)]
    expected += [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert canonicalize_rows(
        embeddings.near_duplicate_vectors(make_vectors_df(spark, rows)).collect()
    ) == canonicalize_rows(expected)
    assert embeddings.near_duplicate_vectors(make_vectors_df(spark, [])).collect() == []


def test_dedup_matches_brute_force_on_sample(spark):
    sample = load_sample_rows("embeddings")
    expected = brute_force_deduplicate(
        [row["vec_id"] for row in sample],
        np.array([row["embedding"] for row in sample]),
    )
    assert canonicalize_rows(
        queries.embedding_near_dedup(spark, sample_dir("sf0.01")).collect()
    ) == canonicalize_rows(expected)
