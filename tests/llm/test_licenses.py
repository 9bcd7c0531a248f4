import re

import pytest
from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from spokeflow.llm import licenses, queries
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    load_sample_rows,
    canonicalize_rows,
)
from tests.support import sample_dir

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def find_expected_phrase_positions(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    matches = [
        (start, label)
        for start in range(len(words))
        for tokens, label in phrases
        if words[start : start + len(tokens)] == tokens
    ]
    return len(words), matches


# These license notices are synthetic.
@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under CC BY-NC-SA 4.0.", ["cc-by-nc-sa"]),
        ("the GNU General Public License, version 3", ["gpl-3.0"]),
        ("the GNU Lesser General Public Licence v2.1", ["lgpl-2.1"]),
        ("SPDX-License-Identifier: MIT-0", ["mit-0"]),
        ("SPDX-License-Identifier: Apache-2.0 licensed", ["apache-2.0"]),
        (
            "MIT License or Apache License. All rights reserved.",
            ["mit", "apache", "all-rights-reserved"],
        ),
        ("See https://creativecommons.org/licenses/by-sa/4.0/", ["cc-by-sa"]),
        (
            "This is not licensed under the MIT License, and not in the public domain.",
            [],
        ),
        ("Wir fahren mit dem Rad; submit license plates to the apaches.", []),
        ("Tous droits réservés", ["all-rights-reserved"]),
    ],
)
def test_overlaps_are_resolved_by_priority_and_containment(text, labels):
    assert [label for _, _, label, _ in licenses.scan_text(text.encode())[2]] == labels


def test_every_rule_is_a_candidate_for_matching_text():
    rules = licenses.signature_rules()
    assert len(rules) >= 200
    for rule in rules:
        simplified_pattern = (
            rule.pattern.pattern.decode()
            .removesuffix("(?= )")
            .replace(r"\S+", "word")
            .replace(r"\d", "1")
        )
        fast_settings = settings(
            database=None, phases=[Phase.generate], derandomize=True
        )
        text = find(
            st.from_regex(simplified_pattern, fullmatch=True),
            bool,
            settings=fast_settings,
        )
        assert rule in licenses.get_candidate_rules(text.encode().split()), text


def test_base_phrases_match_brute_force_on_edge_cases(spark):
    rows = make_edge_case_rows(
        "CC_BY cc\nby: cc cc by by",
        "not under the MIT License",
        "émit license, mit licenses, mit license",
    )
    actual = (
        licenses.scan_licenses(make_documents_df(spark, rows)).drop("text").collect()
    )
    matches = [
        (row.doc_id, row.n_words, [(match.start, match.label) for match in row.base])
        for row in actual
    ]
    assert canonicalize_rows(matches) == canonicalize_rows(
        (doc_id, *find_expected_phrase_positions(text)) for doc_id, text in rows
    )
    assert all({match.label for match in row.base} <= {*row.labels} for row in actual)
    assert all(bool(row.labels) == (row.score > 0) for row in actual)
    assert licenses.scan_licenses(make_documents_df(spark, [])).collect() == []


def test_sample_is_scanned_once_and_matches_brute_force(spark):
    result_df = queries.license_scan(spark, sample_dir("sf0.01"))
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    actual = {row.doc_id: row for row in result_df.collect()}
    for document in load_sample_rows("documents"):
        n_words, matches = find_expected_phrase_positions(document["text"])
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected = (
            n_words,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            labels,
        )
        assert actual[document["doc_id"]][1:6] == expected
