"""Near-duplicate detection with SimHash (Charikar 2002), using an inverted index of positional bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. The index maps (position, byte)
to a posting list of fingerprints. Scanning those lists counts the matching bytes of each pair, and only pairs with
at least 8 - d matches have their Hamming distance checked.

A single index would have only 2,048 posting lists, each growing with the corpus, so it is partitioned into cells. A
cell holds the distinct fingerprints that match at a few anchor positions, chosen so that any 8 - d positions include
an anchor set. Oversized cells are split using 8 - d anchors, which limits each to 256 ** d fingerprints. This
partitioning introduces no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spokeflow.llm.batches import (
    group_starts,
    map_groups,
    apply_text_udf,
    concat_ranges,
    slice_by_size,
)
from spokeflow.llm.components import STAR_SCHEMA, assign_component_ids, union_edges
from spokeflow.sources.scratch import checkpointed, materialize_lookup

HASH_SEED = 42
POSITIONS = 8
ANCHORS = 4
MAX_CELL = 256
SHINGLES_PER_STEP = 65_535
POSTINGS_PER_STEP = 1 << 18
ROWS_PER_BATCH = 50_000
CELL = ("anchors", "anchor_bytes")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash as a signed integer. A bit is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.array(
        [xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _fingerprints(docs: DataFrame, shingle_words: int) -> Column:
    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return apply_text_udf(docs, hash_batch, "long").alias("node")


def build_anchor_sets(min_matches: int) -> dict[int, list[int]]:
    """Map each anchor set to the sets of `min_matches` positions that it covers, all encoded as byte masks."""

    def build_masks(size: int) -> list[int]:
        subsets = combinations(range(POSITIONS), size)
        byte_masks = (
            bytes(0xFF * (position in subset) for position in range(POSITIONS))
            for subset in subsets
        )
        return [int.from_bytes(mask, "little", signed=True) for mask in byte_masks]

    candidates, uncovered, anchor_sets = (
        build_masks(min(ANCHORS, min_matches)),
        build_masks(min_matches),
        {},
    )
    while uncovered:
        best = max(
            candidates,
            key=lambda anchors: sum(mask & anchors == anchors for mask in uncovered),
        )
        anchor_sets[best] = [mask for mask in uncovered if mask & best == best]
        uncovered = [mask for mask in uncovered if mask & best != best]
    return anchor_sets


def _link_cells(members: pa.RecordBatch, max_distance: int) -> Iterator[pa.RecordBatch]:
    """Index complete cells, then find and verify candidate pairs. Yield a spanning forest rather than all pairs."""
    fingerprints = members["node"].to_numpy()
    min_matches = POSITIONS - max_distance
    cell_ids = np.searchsorted(
        group_starts(members, CELL), np.arange(len(fingerprints)), side="right"
    )
    # Anchors match across a cell, so count them without indexing them. At least one match must still come from the index.
    is_anchor = members["anchors"].to_numpy().view(np.uint8).reshape(-1, POSITIONS) > 0
    known_matches = is_anchor & (is_anchor.cumsum(axis=1) < min_matches)
    required_matches = min_matches - known_matches.sum(axis=1)
    row_ids, positions = np.nonzero(~known_matches)
    terms = (
        cell_ids[row_ids] << 11
        | positions << 8
        | fingerprints.view(np.uint8).reshape(-1, POSITIONS)[row_ids, positions]
    )
    order = np.argsort(terms, kind="stable")
    postings = row_ids[order]
    scan_starts = np.argsort(order) + 1
    scan_lengths = np.searchsorted(terms[order], terms, side="right") - scan_starts

    roots = np.arange(len(fingerprints))
    for probes in slice_by_size(np.bincount(row_ids, scan_lengths), POSTINGS_PER_STEP):
        chunk = slice(*np.searchsorted(row_ids, [probes.start, probes.stop]))
        candidates = (
            np.repeat(row_ids[chunk], scan_lengths[chunk]) << 32
            | postings[concat_ranges(scan_starts[chunk], scan_lengths[chunk])]
        )
        pairs, match_counts = np.unique(candidates, return_counts=True)
        pairs = pairs[match_counts >= required_matches[pairs >> 32]]
        left, right = pairs >> 32, pairs & 0xFFFFFFFF
        within_distance = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        union_edges(roots, left[within_distance], right[within_distance])
    is_non_root = roots != np.arange(len(fingerprints))
    yield pa.record_batch(
        {"node": fingerprints[is_non_root], "root": fingerprints[roots[is_non_root]]}
    )


def build_fingerprint_edges(
    fingerprints_df: DataFrame, max_distance: int, max_cell_size: int
) -> DataFrame:
    """Return edges (`node`, `root`) that connect all distinct fingerprints (`node`) within `max_distance` bits."""

    def to_long_array(values: list[int]) -> Column:
        return F.lit(values).cast("array<long>")

    def assign_cells(df: DataFrame, anchors: Column) -> DataFrame:
        exploded_df = df.select("node", F.explode(anchors).alias("anchors"))
        return exploded_df.withColumn(
            "anchor_bytes", F.col("node").bitwiseAND(F.col("anchors"))
        )

    anchor_sets = build_anchor_sets(POSITIONS - max_distance)
    members = assign_cells(fingerprints_df, to_long_array(list(anchor_sets)))
    cell_sizes_df = (
        members.groupBy(*CELL).count().filter(F.col("count") > 1).hint("rebalance")
    )
    refined_anchors = F.map_from_arrays(
        to_long_array(list(anchor_sets)),
        F.array([to_long_array(masks) for masks in anchor_sets.values()]),
    )
    anchors = F.when(
        F.col("count") > max_cell_size, refined_anchors[F.col("anchors")]
    ).otherwise(F.array("anchors"))
    cells_df = assign_cells(members.join(cell_sizes_df, list(CELL)), anchors)
    return map_groups(
        cells_df,
        CELL,
        partial(_link_cells, max_distance=max_distance),
        STAR_SCHEMA,
        ROWS_PER_BATCH,
    )


def _find_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    max_cell_size: int = MAX_CELL,
) -> DataFrame:
    """Return each row's `doc_id`, fingerprint (`node`), and its group's minimum fingerprint (`root`) and `component_id`."""
    if shingle_words < 1 or not 0 <= max_distance < POSITIONS:
        raise ValueError(
            "A shingle needs a word, and the distance must leave a byte in common"
        )
    hashed_df = checkpointed(docs.select("doc_id", _fingerprints(docs, shingle_words)))
    fingerprints_df = checkpointed(
        hashed_df.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    components_df = assign_component_ids(
        fingerprints_df,
        build_fingerprint_edges(fingerprints_df, max_distance, max_cell_size),
    )
    groups_df = fingerprints_df.join(components_df, "node", "left").select(
        "node",
        F.coalesce("root", "node").alias("root"),
        F.coalesce("component_id", "first_id").alias("component_id"),
    )
    return hashed_df.join(groups_df.hint("rebalance"), "node")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_cell_size: int = MAX_CELL,
) -> DataFrame:
    """Return one row per input row, with only `doc_id`, `fingerprint` (signed 64-bit) and `component_id`.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle forms a single shingle; a
    null or blank text has fingerprint 0 and is matched like any other. `component_id` is the smallest id in the
    connected component. Duplicate rows are preserved. Rows with a null id are matched too, but `component_id` is null
    only if every id in the component is null. Cells larger than `max_cell_size` are split, which does not affect
    the result.
    """
    groups_df = _find_duplicate_groups(docs, shingle_words, max_distance, max_cell_size)
    return groups_df.select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate `docs` to one row per near-duplicate group, keeping all columns.

    The row with the smallest id is kept (nulls last), with ties broken by fingerprint, text and a hash of all columns.
    Only rows that share an id are hashed twice, and no text is shuffled as long as there are few ids to drop.
    """
    groups_df = _find_duplicate_groups(docs, shingle_words, max_distance)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    id_status_df = groups_df.groupBy("doc_id").agg(
        F.bool_or(is_canonical).alias("kept"), F.count("*").alias("n_rows")
    )
    flagged_ids_df = materialize_lookup(
        id_status_df.filter(~F.col("kept") | (F.col("n_rows") > 1))
    )
    hashed_df = docs.select(
        F.struct("*").alias("row"), _fingerprints(docs, shingle_words)
    )
    same_id = F.col("row.doc_id").eqNullSafe(F.col("doc_id"))
    deduped_df = hashed_df.select("row").join(flagged_ids_df, same_id, "anti")
    shared_ids_df = flagged_ids_df.filter("kept")
    if shared_ids_df.count():
        canonical_df = (
            groups_df.filter(is_canonical)
            .groupBy("root", "doc_id")
            .agg(F.min("node").alias("leader"))
        )
        candidates_df = hashed_df.join(shared_ids_df, same_id, "semi").join(
            canonical_df, same_id & (F.col("node") == F.col("leader"))
        )
        canonical_row = F.min_by(
            "row", F.struct("row.text", F.xxhash64(F.col("row").cast("string")))
        ).alias("row")
        deduped_df = deduped_df.union(
            candidates_df.groupBy("root").agg(canonical_row).select("row")
        )
    return deduped_df.select("row.*")
