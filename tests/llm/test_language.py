import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spokeflow.llm import language, queries
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)
from tests.support import sample_dir

SYLLABLES = {"aa": "ba de ki lo mu", "bb": "sch ein über zu ba", "cc": "qué ño 𐐨a de"}
TRAINING = [
    (seed, generate_text(seed, 60, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in range(3)
]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_languages(
        make_documents_df(
            spark, [*TRAINING, (7, "xyz", None), (8, None, "aa"), (9, "42", "dd")]
        )
    )


def features(word, ngram_size):
    padded = f" {word} "
    ngrams = [
        padded[start : start + ngram_size]
        for start in range(len(padded) - ngram_size + 1)
    ]
    return [ngram for ngram in ngrams if ngram != " "] if ngram_size else [word]


def gains_by_hand(word):
    for ngram_size in (0, 4, 3, 2, 1):
        counts_by_lang = {lang: Counter() for lang in SYLLABLES}
        for _, text, lang in TRAINING:
            counts_by_lang[lang].update(
                feature
                for token in text.split()
                for feature in features(token, ngram_size)
            )
        min_frequency = min(
            min(counts.values()) / counts.total() for counts in counts_by_lang.values()
        )
        if known_features := [
            feature
            for feature in features(word, ngram_size)
            if any(counts[feature] for counts in counts_by_lang.values())
        ]:
            return [
                sum(
                    math.log(10 * counts[feature] / counts.total() / min_frequency)
                    for feature in known_features
                    if counts[feature]
                )
                / len(known_features)
                for counts in counts_by_lang.values()
            ]
    return [0.0] * len(SYLLABLES)


def test_word_gains_match_brute_force_at_each_backoff_level(model):
    words = ["ba", "de", "schschschschschein", "xkilx", "xñox", "xüx", "x𐐨x", "漢字"]
    assert model.languages == list(SYLLABLES)
    assert model.word_gains(np.array(words, object)).T == pytest.approx(
        np.array([*map(gains_by_hand, words)])
    )


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_first_language(
    model,
):
    actual = model.predict(
        pa.array(["", "12 !", "́", "漢字", "ÜBER, schein!"])
    ).to_pylist()
    assert [row["lang_pred"] for row in actual] == ["und", "und", "und", "aa", "bb"]
    assert [row["score"] for row in actual[:4]] == pytest.approx([0, 0, 0, 1 / 3])


def test_handles_edge_cases_and_empty_model(spark, model):
    rows = make_edge_case_rows()
    actual = (
        language.identify_languages(make_documents_df(spark, rows), model)
        .select("text", "lang_pred", "score")
        .collect()
    )
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert all(
        (row.lang_pred == "und") != any(map(str.isalpha, row.text or ""))
        for row in actual
    )
    empty_model = language.fit_languages(make_documents_df(spark, []))
    assert empty_model.predict(pa.array(["word"])).to_pylist() == [
        {"lang_pred": "und", "score": 0}
    ]
    assert (
        language.identify_languages(make_documents_df(spark, []), empty_model).collect()
        == []
    )


@pytest.mark.parametrize("bound", [{"min_frequency": 0.02}, {"max_entries": 5}])
def test_broadcast_limits_do_not_change_predictions(spark, model, bound):
    words = sorted({word for _, text, _ in TRAINING for word in text.split()})
    rows = make_edge_case_rows(
        *words,
        *(text for _, text, _ in TRAINING),
        *(f"{word} " * 900 + "baba" for word in ("ki", "ño")),
    )
    bounded_model = language.fit_languages(make_documents_df(spark, TRAINING), **bound)
    actual = (
        language.identify_languages(make_documents_df(spark, rows), bounded_model)
        .select("text", "lang_pred", "score")
        .collect()
    )
    expected = model.predict(pa.array([row.text or "" for row in actual])).to_pylist()
    assert len(actual) == len(rows)
    assert [row.lang_pred for row in actual] == [row["lang_pred"] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row["score"] for row in expected], abs=1e-12
    )


def test_accuracy_on_held_out_sample_documents(spark):
    true_langs = {row["doc_id"]: row["lang"] for row in load_sample_rows("documents")}
    actual = queries.language_id(spark, sample_dir("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        i: zlib.crc32(str(i).encode()) % 5 == 0 for i in true_langs
    }
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in actual if row.held_out]
        )
        >= 0.98
    )
