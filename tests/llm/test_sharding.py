import random
import zlib
from collections import Counter, defaultdict

import pytest

from spokeflow.llm import queries, sharding
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    load_sample_rows,
    canonicalize_rows,
)
from tests.support import sample_dir


def shard_sizes_in_bytes(manifest):
    """Return the total bytes per shard, asserting that each shard's slots are contiguous from 0."""
    slots, sizes = defaultdict(list), Counter()
    for row in manifest:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_shards_meet_target_size_with_skewed_source_and_large_duplicate_group(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "ROWS_PER_STRIPE", 100)
    rng = random.Random(3)
    texts = [
        generate_text(0, 12) if i % 3 == 0 else generate_text(i // 4, 5 + i // 4 % 20)
        for i in range(3_000)
    ]
    sources = ["hot"] * 10 + [None, *"stuvwxyz"]
    rows = [
        (i, text, "ab"[len(text) % 2], rng.choice(sources))
        for i, text in enumerate(texts)
    ]
    total_bytes = sum(len(text) + 16 for text in texts)
    manifest = sharding.assign_shards(
        make_documents_df(spark, rows),
        ["lang", "source"],
        target_bytes=total_bytes // 7 + 1,
    ).collect()
    sizes = shard_sizes_in_bytes(manifest)
    assert sorted(sizes) == list(range(7)) and list(sizes.values()) == pytest.approx(
        [total_bytes / 7] * 7, rel=0.02
    )
    shards_by_text = defaultdict(set)
    langs_by_shard = defaultdict(set)
    for row in manifest:
        shards_by_text[texts[row.doc_id]].add(row.shard)
        langs_by_shard[row.shard].add(rows[row.doc_id][2])
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        generate_text(0, 12)
    ]
    assert sum(len(langs) > 1 for langs in langs_by_shard.values()) <= 2


def test_duplicate_rows_exceeding_shard_size_are_split_across_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "ROWS_PER_STRIPE", 100)
    rows = (
        [(i, generate_text(i, 6)) for i in range(600)]
        + [(7, generate_text(7, 6))] * 600
        + [(None, None)] * 1_800
    )
    sizes = shard_sizes_in_bytes(
        sharding.assign_shards(
            make_documents_df(spark, rows), ["n_chars"], shards=4
        ).collect()
    )
    assert sizes.total() == sum(len(text or "") + 16 for _, text in rows)
    assert list(sizes.values()) == pytest.approx([sizes.total() / 4] * 4, rel=0.02)


def test_edge_case_rows_are_written_to_assigned_shards(spark, tmp_path):
    rows = make_edge_case_rows()
    docs_df = make_documents_df(spark, rows)
    manifest_df = sharding.assign_shards(docs_df, ["lang", "n_chars"], shards=3)
    assert sum(shard_sizes_in_bytes(manifest_df.collect()).values()) == sum(
        len((text or "").encode()) + 16 for _, text in rows
    )
    sharding.write_shards(docs_df, manifest_df, str(tmp_path / "shards"))
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards"))
        .select("doc_id", "text", "shard", "slot")
        .collect()
    )
    assert canonicalize_rows(row[:2] for row in written_rows) == canonicalize_rows(rows)
    assert canonicalize_rows(
        (row[0], *row[2:]) for row in written_rows
    ) == canonicalize_rows(manifest_df["doc_id", "shard", "slot"].collect())


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_fewer_rows_than_shards(spark, rows):
    manifest = sharding.assign_shards(
        make_documents_df(spark, rows), ["source"], shards=3
    ).collect()
    assert [
        (row.doc_id, row.size, row.slot, 0 <= row.shard < 3) for row in manifest
    ] == [(1, 16, 0, True)] * len(rows)


def test_sample_shards_are_balanced_without_python_udfs(spark):
    manifest_df = queries.kd_tree_shards(spark, sample_dir("sf0.1"))
    assert "Python" not in get_physical_plan(
        manifest_df
    ) and "Arrow" not in get_physical_plan(manifest_df)
    manifest = manifest_df.collect()
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in load_sample_rows("documents", "sf0.1")
    }
    expected = [
        (i, len(text) + 16, zlib.crc32(text), "bytes") for i, text in texts.items()
    ]
    assert canonicalize_rows(row[:4] for row in manifest) == canonicalize_rows(expected)
    sizes = shard_sizes_in_bytes(manifest)
    max_row_size = max(row.size for row in manifest)
    assert sorted(sizes) == list(range(40))
    assert list(sizes.values()) == pytest.approx(
        [sizes.total() / 40] * 40, abs=max_row_size
    )
