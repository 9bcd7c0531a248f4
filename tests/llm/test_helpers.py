import random

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeflow.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    map_groups,
    prepare_workers,
    slice_by_size,
)
from spokeflow.llm.components import connected_components
from spokeflow.llm.words import WordCache, extract_letter_words
from tests.llm.samples import groups_of


@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
@settings(database=None, deadline=None)
def test_slice_by_size_covers_all_items_within_limit(sizes, limit):
    parts = [sizes[part] for part in slice_by_size(np.array(sizes, int), limit)]
    assert sum(parts, []) == sizes and all(sum(part[1:]) < limit for part in parts)


@given(st.lists(st.text("aB é́\n1.漢")))
@settings(database=None, deadline=None)
def test_extract_letter_words_returns_runs_of_letters_and_marks(texts):
    words = extract_letter_words(pa.array(texts, pa.string()))
    actual = list(
        zip(words.rows.tolist(), words.vocabulary.take(words.codes).to_pylist())
    )
    pattern = r"\p{M}*\p{L}[\p{L}\p{M}]*"
    assert actual == [
        (row, word)
        for row, text in enumerate(texts)
        for word in regex.findall(pattern, text.lower())
    ]


def test_word_cache_handles_eviction_and_hash_collisions():
    cache_misses = []

    def reverse_words(words):
        cache_misses.extend(words)
        return [word[::-1].encode() for word in words]

    cache = WordCache(reverse_words, max_bytes=5_000)
    rng = random.Random(1)
    colliding_words = ["a" + "x" * 255 + "b", "b" + "x" * 255 + "a"]
    for _ in range(40):
        words = ["often", "", *colliding_words, *map(str, rng.sample(range(3_000), 20))]
        assert cache(pa.array(words)).to_pylist() == [
            word[::-1].encode() for word in words
        ]
    assert cache_misses.count("often") == 1


def test_prepare_workers_limits_batch_size_unless_already_configured(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(BATCH_BYTES_SETTING, "9000000")
    for session, limit in ((default_session, BATCH_BYTES), (tuned_session, 9_000_000)):
        prepare_workers(session)
        assert session.conf.get(BATCH_BYTES_SETTING) == str(limit)


def test_map_groups_does_not_split_groups_across_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    def count_by_key(batch):
        keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
        yield pa.record_batch({"key": keys, "n": counts})

    df = session.range(900).selectExpr("CAST(sqrt(id) AS long) AS key")
    actual = map_groups(
        df, ["key"], count_by_key, "key long, n long", batch_rows=10
    ).collect()
    assert sorted(map(tuple, actual)) == [(key, 2 * key + 1) for key in range(30)]


def test_connected_components_handles_chain_star_and_random_edges(spark):
    session = spark.newSession()
    rng = random.Random(2)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((leaf, 999) for leaf in range(500, 1000))]
    edges += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(120)]
    actual = dict(
        connected_components(
            session.createDataFrame(edges, "node long, root long")
        ).collect()
    )
    roots = groups_of(1000, edges)
    assert actual == {
        node: roots[node] for edge in edges if edge[0] != edge[1] for node in edge
    }
