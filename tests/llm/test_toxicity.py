import pickle
import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spokeflow.llm import cue_terms, queries, toxicity, word_index
from spokeflow.llm.block_max import BlockMaxIndex
from spokeflow.llm.cue_terms import count_cues
from spokeflow.llm.word_index import WordIndex
from spokeflow.llm.words import VocabularyIndex
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)
from tests.support import sample_dir

# Made-up words used as placeholders for real insults.
INSULTS = ["grobnik", "zwarf", "snurgle", "snurgled", "snurgler"]
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed, n_words):
    words = generate_text(seed, n_words).split()
    rng = random.Random(seed)
    for position in rng.sample(range(n_words), max(2, n_words // 30)):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


def encode_as_letters(number):
    return "".join(chr(ord("a") + int(digit)) for digit in f"{number:05}"[::-1])


def fit_toxicity_model(spark, examples):
    texts, labels = zip(*examples)
    train_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(texts)), "text": texts, "toxic": labels})
    )
    return toxicity.fit_toxicity(
        train_df.select("doc_id", "text"), train_df.select("doc_id", "toxic")
    )


@pytest.fixture(scope="module")
def model(spark):
    duplicated_text = f"{generate_toxic_text(1, 40)} harmless bystander words"
    rows = [
        (i, generate_toxic_text(i, 40 + i) if i % 8 == 0 else generate_text(i, 40 + i))
        for i in range(240)
    ]
    rows += [
        (300 + i, f"{generate_text(i, 1)} {duplicated_text}") for i in range(12)
    ] + [(400, None), (401, ""), (None, "zwarf")]
    labels = [(i, int(i % 8 == 0)) for i in range(240)] + [
        (300 + i, 1) for i in range(12)
    ]
    labels += [(400, 0), (401, None), (None, 1), (8, 0), (9, 0), (999, 1)]
    return toxicity.fit_toxicity(
        make_documents_df(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


@pytest.mark.parametrize("block_size", [1, 7, 64])
def test_block_max_index_returns_exact_nearest_neighbours(block_size):
    rng = np.random.default_rng(block_size)
    dense = rng.integers(1, 4, (600, 25)) * (rng.random((600, 25)) < 0.12)
    dense = dense[dense.any(axis=1)]
    dense = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(vectors, 25, block_size)
    for query, dot_products in zip(vectors[:80], (dense @ dense.T).round(12)):
        expected_indices = sorted(
            np.flatnonzero(dot_products), key=lambda i: (-dot_products[i], i)
        )[:9]
        indices, similarities = index.nearest(query, 9)
        assert indices.tolist() == expected_indices and similarities == pytest.approx(
            dot_products[expected_indices]
        )


def test_word_is_counted_under_first_matching_cue():
    actual = count_cues(
        pa.array(["Abc abcd ABCDE, abcd x", ""]), ["abcde", "abc*", "x"]
    ).to_pylist()
    assert actual == [
        {"terms": [0, 1, 2], "counts": [1, 2, 1], "n_other": 1},
        {"terms": [], "counts": [], "n_other": 0},
    ]


def test_calibration_recovers_toxic_rate():
    slope, intercept = toxicity.fit_sigmoid(
        *np.array([[0, 0, 1, 1], [0, 1, 0, 1], [900, 100, 200, 800]])
    )
    assert 1 / (1 + np.exp([-intercept, -slope - intercept])) == pytest.approx(
        [0.1, 0.8], abs=0.01
    )


def test_cues_match_insults_but_not_similar_words_or_duplicated_benign_text(model):
    cue_counts = count_cues(
        pa.array([" ".join(INSULTS), "harmless bystander grobe"]), model.cues
    ).to_pylist()
    assert [row["n_other"] for row in cue_counts] == [0, 3]


@pytest.mark.parametrize("n_examples", [3_000, 50_000])
def test_insult_rare_in_clean_texts_remains_a_cue_as_training_set_grows(
    spark, n_examples
):
    middle_words = (
        "grobnik" if i % 32 == 0 or i % 440 == 1 else "plain" for i in range(n_examples)
    )
    examples = [
        (f"{encode_as_letters(i // 8)} {word} end", int(i % 8 == 0))
        for i, word in enumerate(middle_words)
    ]
    assert fit_toxicity_model(spark, examples).cues == ["grobnik"]


def test_number_of_cues_is_not_capped(spark):
    insults = [f"{encode_as_letters(i)}zwarf" for i in range(400)]
    examples = [(f" x{encode_as_letters(i)} ".join(insults), 1) for i in range(6)]
    examples += [(" ".join(f"y{encode_as_letters(i)}" for i in range(1_000)), 0)] * 50
    assert sorted(fit_toxicity_model(spark, examples).cues) == sorted(insults)


def test_word_index_returns_exact_nearest_neighbours():
    texts = [generate_text(seed, 5 + seed % 60) for seed in range(340)]
    vocabulary = sorted({word for text in texts for word in text.split()})
    counts = np.array(
        [[words.count(word) for word in vocabulary] for words in map(str.split, texts)]
    )
    doc_freqs = (counts[:300] > 0).sum(axis=0)
    tfidf = (
        (counts > 0)
        * (1 + np.log(np.maximum(counts, 1)))
        * (1 + np.log(301 / (1 + doc_freqs)))
    )
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    bags_of_words = [
        (np.flatnonzero(row), row[row > 0]) for row in counts[:300, doc_freqs > 0]
    ]
    results = WordIndex(
        pa.array(vocabulary).filter(doc_freqs > 0), bags_of_words
    ).nearest(pa.array(texts), 9)
    for (indices, similarities), dot_products in zip(
        results, tfidf @ tfidf[:300].T, strict=True
    ):
        assert similarities == pytest.approx(
            np.sort(dot_products[dot_products > 0])[::-1][:9], abs=1e-6
        )
        assert similarities == pytest.approx(dot_products[indices], abs=1e-6)


def test_texts_without_cues_are_scored_by_nearest_neighbours(spark):
    toxic_examples = [(f"{generate_text(i, 3)} zwarf grobnik", 1) for i in range(3)]
    fitted_model = fit_toxicity_model(
        spark, [*toxic_examples, *((generate_text(i, 6), 0) for i in range(3, 15))]
    )
    duplicate, similar, clean = fitted_model.judge(
        pa.array([toxic_examples[0][0], "you grobnik", generate_text(7, 5)])
    ).to_pylist()
    assert fitted_model.cues == []
    assert duplicate["evidence"][0] == {"doc_id": 0, "similarity": 1, "toxic_share": 1}
    assert clean["evidence"][0]["doc_id"] == 7
    assert duplicate["score"] > similar["score"] > 0.5 > clean["score"]


def test_unseen_and_edge_case_rows_are_scored_with_evidence(spark, model):
    rows = make_edge_case_rows(
        *(generate_toxic_text(1_000 + seed, 30 * seed) for seed in range(1, 6))
    )
    scored_rows = (
        toxicity.score_toxicity(make_documents_df(spark, rows), model)
        .drop("text")
        .collect()
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    flagged_rows = [row for row in scored_rows if row.predicted]
    assert sorted(row.doc_id for row in flagged_rows) == [0, 1, 2, 3, 4]
    assert all(row.cues and row.evidence[0].toxic_share == 1 for row in flagged_rows)


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, predicted):
    fitted_model = toxicity.fit_toxicity(
        make_documents_df(spark, [(1, "a b"), (2, None)]),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    assert [
        row["score"] >= 0.5
        for row in fitted_model.judge(pa.array(["", "a b"])).to_pylist()
    ] == [predicted] * 2


def test_held_out_documents_are_scored_accurately_despite_flipped_labels(
    spark, tmp_path
):
    labels = load_sample_rows("labels", "sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in true_labels else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{sample_dir('sf0.1')}/documents.parquet", tmp_path)
    scored_rows = [
        row
        for row in queries.toxicity_scores(spark, str(tmp_path)).collect()
        if row.doc_id in true_labels
    ]
    assert all(
        row.held_out and row.predicted == (row.score >= 0.5) for row in scored_rows
    )
    assert (
        np.mean([row.predicted for row in scored_rows if true_labels[row.doc_id]])
        >= 0.9
    )
    assert (
        np.mean([row.predicted for row in scored_rows if not true_labels[row.doc_id]])
        <= 0.01
    )
    assert (
        np.mean([(row.score - true_labels[row.doc_id]) ** 2 for row in scored_rows])
        <= 0.015
    )


def test_large_word_index_serializes_compactly_and_stays_exact():
    rng = np.random.default_rng(0)
    vocabulary = np.array([encode_as_letters(i) for i in range(1_500)])
    counts = rng.geometric(0.7, (3_000, 1_500)) * (
        rng.random((3_000, 1_500)) < np.geomspace(0.3, 0.01, 1_500)
    )
    counts[0, -1], counts[2_500] = 70_000, counts[1]
    index = WordIndex(
        pa.array(vocabulary), [(np.flatnonzero(row), row[row > 0]) for row in counts]
    )
    serialized = pickle.dumps(index)
    assert len(serialized) < 3 * np.count_nonzero(counts)

    tfidf = (
        (counts > 0)
        * (1 + np.log(np.maximum(counts, 1)))
        * (1 + np.log(3_001 / (1 + (counts > 0).sum(axis=0))))
    )
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    results = pickle.loads(serialized).nearest(
        pa.array([" ".join(vocabulary.repeat(row)) for row in counts[:40]]), 9
    )
    for (indices, similarities), dot_products in zip(
        results, tfidf[:40] @ tfidf.T, strict=True
    ):
        assert similarities == pytest.approx(np.sort(dot_products)[::-1][:9], abs=1e-6)
        assert similarities == pytest.approx(dot_products[indices], abs=1e-6)


def test_scoring_a_training_example_skips_neighbour_search(model, monkeypatch):
    search_results = []
    original_nearest = WordIndex.nearest

    def spy_nearest(index, texts, k):
        for result in original_nearest(index, texts, k):
            search_results.append(result)
            yield result

    monkeypatch.setattr(WordIndex, "nearest", spy_nearest)
    example, variant = model.judge(
        pa.array([generate_text(3, 43), f"{generate_text(3, 43)} !"])
    ).to_pylist()
    assert example == variant and example["evidence"][0]["doc_id"] == 3
    assert len(search_results) == 1


def test_posting_lists_are_skipped_for_words_common_only_in_a_rare_language(
    monkeypatch,
):
    updated_indices = []
    original_add_at = word_index._add_at

    def spy_add_at(sums, indices, values):
        updated_indices.extend(indices)
        original_add_at(sums, indices, values)

    monkeypatch.setattr(word_index, "_add_at", spy_add_at)
    bags_of_words = [
        (np.arange(5) + 5 * (i % 12 == 0), np.ones(5, int)) for i in range(24_000)
    ]
    index = WordIndex(pa.array(list("abcdefghij")), bags_of_words)
    ((neighbour_indices, similarities),) = index.nearest(pa.array(["f g h i j"]), 3)
    assert neighbour_indices.tolist() == [0, 12, 24] and similarities.tolist() == [
        1,
        1,
        1,
    ]
    assert not updated_indices


@pytest.mark.parametrize("texts_per_block", [7, 100, 2_048])
def test_neighbour_ranking_is_independent_of_block_and_step_size(
    monkeypatch, texts_per_block
):
    monkeypatch.setattr(word_index, "TEXTS_PER_BLOCK", texts_per_block)
    monkeypatch.setattr(word_index, "PRODUCTS_PER_STEP", 20_000)
    monkeypatch.setattr(word_index, "POSTINGS_PER_STEP", 500)
    rng = np.random.default_rng(1)
    vocabulary = np.array([encode_as_letters(i) for i in range(600)])
    language_mask = np.arange(600) % 3 == rng.choice(3, (1_500, 1), p=[0.7, 0.2, 0.1])
    occurrence_mask = rng.random((1_500, 600)) < np.geomspace(
        2, 0.02, 600
    ) * rng.uniform(0.1, 1, (1_500, 1))
    counts = rng.geometric(0.5, (1_500, 600)) * occurrence_mask * language_mask
    counts[1_400:1_420] = counts[3]
    index = WordIndex(
        pa.array(vocabulary), [(np.flatnonzero(row), row[row > 0]) for row in counts]
    )

    tfidf = (
        (counts > 0)
        * (1 + np.log(np.maximum(counts, 1)))
        * (1 + np.log(1_501 / (1 + (counts > 0).sum(axis=0))))
    )
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    texts = ["", "unheard", *(" ".join(vocabulary.repeat(row)) for row in counts[:60])]
    empty, out_of_vocabulary, *results = index.nearest(pa.array(texts), 9)
    assert len(empty[0]) == len(out_of_vocabulary[0]) == 0
    for (indices, similarities), dot_products in zip(
        results, (tfidf[:60] @ tfidf.T.astype(np.float32)).round(6), strict=True
    ):
        assert indices.tolist() == np.argsort(-dot_products, kind="stable")[:9].tolist()
        assert similarities.tolist() == dot_products[indices].tolist()


@pytest.mark.parametrize("vocabulary", [[], [""]])
def test_index_of_empty_examples_returns_no_neighbours(vocabulary):
    index = WordIndex(
        pa.array(vocabulary, pa.string()),
        [(np.empty(0, np.int32), np.empty(0, np.uint8))],
    )
    assert [
        len(indices) for indices, _ in index.nearest(pa.array(["", "word"]), 3)
    ] == [0, 0]
    assert list(index.nearest(pa.array([], pa.string()), 3)) == []


def test_vocabulary_index_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        "spokeflow.llm.words.word_hashes",
        lambda words: np.array(list(map(len, words.to_pylist()))),
    )
    index = VocabularyIndex(pa.array(["bb", "a", "cc", "dd", "eee"]))
    assert index.places(
        pa.array(["dd", "xx", "eee", "", "bb", "long", "cc"])
    ).tolist() == [3, 5, 4, 5, 0, 5, 2]


@pytest.mark.parametrize("n_more_cues", [0, 2_000])
def test_prefilter_keeps_all_texts_containing_a_cue(n_more_cues):
    cues = [
        "zwarf",
        "snurg*",
        "örk",
        "k",
        *(f"{encode_as_letters(i)}q" for i in range(n_more_cues)),
    ]
    with_cues = [
        "ZWARF",
        "a\nzwarf\n",
        "1zwarf_x",
        "so-Snurgled",
        "(ÖRK)",
        "\N{KELVIN SIGN}",
        "x\N{EM DASH}zwarf",
    ]
    without_cues = ["zwarfs", "unsnurgled", "plain words"]
    texts = pa.array(with_cues + without_cues)
    assert [bool(row["terms"]) for row in count_cues(texts, cues).to_pylist()] == [
        True
    ] * 7 + [False] * 3
    assert cue_terms._prefilter_texts(texts, cues).to_pylist() == with_cues + (
        without_cues if n_more_cues else [""] * 3
    )
