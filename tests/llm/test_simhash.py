import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from spokeflow.llm import queries, simhash
from tests.llm.samples import (
    make_documents_df,
    groups_of,
    min_component_ids,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
    canonicalize_rows,
)
from tests.support import sample_dir


def compute_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (i, j)
        for i, j in combinations(range(len(fingerprints)), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
    ]


def cluster_by_brute_force(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [compute_simhash(text) for _, text in rows]
    return list(
        zip(
            ids,
            fingerprints,
            min_component_ids(ids, find_near_duplicate_pairs(fingerprints, 2)),
        )
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = make_edge_case_rows(
        *(f"{generate_text(5, 3_000)} {generate_text(seed, 2)}" for seed in range(8)),
        "TWO\twords ",
    )
    actual = simhash.near_duplicates(make_documents_df(spark, rows)).collect()
    assert canonicalize_rows(
        (i, fingerprint % 2**64, min_id) for i, fingerprint, min_id in actual
    ) == canonicalize_rows(cluster_by_brute_force(rows))


def test_sample_data_matches_brute_force(spark):
    expected = cluster_by_brute_force(
        [(row["doc_id"], row["text"]) for row in load_sample_rows("documents")]
    )
    actual = queries.simhash_near_dedup(spark, sample_dir("sf0.01")).collect()
    assert canonicalize_rows(actual) == canonicalize_rows(
        (i, f"{fingerprint:016x}", min_id) for i, fingerprint, min_id in expected
    )


@pytest.mark.parametrize(("distance", "max_cell"), [(2, 10_000), (2, 3), (3, 20)])
def test_oversized_cells_preserve_connected_components(spark, distance, max_cell):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    fingerprints = list(centres)
    for _ in range(700):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = sorted(set(fingerprints))
    node_ids = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = simhash.build_fingerprint_edges(
        spark.createDataFrame(zip(node_ids), "node long"), distance, max_cell
    ).collect()
    actual = groups_of(
        len(fingerprints),
        [(node_ids.index(node), node_ids.index(root)) for node, root in edges],
    )
    assert actual == groups_of(
        len(fingerprints), find_near_duplicate_pairs(fingerprints, distance)
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, "a b c"),
        (2, "A B C"),
        (2, "A B C"),
        (7, None),
        (8, ""),
        (None, "alone"),
        (None, "a b c"),
        (9, "own"),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (9, "another under the same id"), (None, "Alone")]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (2, "A B C"),
        (7, None),
        (None, "Alone"),
        (9, "own"),
        (9, "another under the same id"),
    ]
    assert canonicalize_rows(
        row[:2] for row in deduplicated_df.collect()
    ) == canonicalize_rows(expected)
