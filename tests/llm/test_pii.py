"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re
from functools import partial

from spokeflow.llm import pii, queries
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    load_sample_rows,
)
from tests.support import sample_dir

PII_TYPES = ("email", "ip", "card", "phone")


def is_card(value):
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PII_PATTERNS = (
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    (r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= sum(map(str.isdigit, value)) <= 15,
    ),
)


def find_expected_spans(text):
    if not re.search("[0-9@]", text or ""):
        return []
    matches = [
        (m.start(), rank, m.end())
        for rank, (pattern, is_valid) in enumerate(PII_PATTERNS)
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return [(PII_TYPES[rank], start, end) for start, rank, end in sorted(matches)]


def redact_spans(text, spans):
    parts, cursor = [], 0
    for kind, start, end in spans:
        parts.append(f"{text[cursor:start]}[{kind.upper()}]" if start >= cursor else "")
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]


def test_detection_and_redaction_match_brute_force_on_fuzzed_and_edge_case_rows(spark):
    rng = random.Random(4)
    fragments = [
        "a@b.c",
        "_d@e.f",
        "10.0.0.1",
        "256",
        "0007",
        "4111 1111 1111 1111",
        "+1 (555) 555-0100",
        *"@.-+ 1x🙂﻿\n",
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(400)
    ]
    stress_texts = [
        "é 1.2.3.4 x" * 3_000,
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "+41111111111114 1.2.3.4@5.6",
    ]
    rows = make_edge_case_rows(*fuzzed_texts, *stress_texts)
    docs_df = make_documents_df(spark, rows)
    actual = pii.redact(pii.find_personal_data(docs_df))
    assert sorted(actual.columns) == sorted(docs_df.columns)
    actual = actual.select("doc_id", "text", "spans").collect()
    texts = dict(rows)
    assert len(actual) == len(rows)
    for doc_id, text, spans in actual:
        assert [
            tuple(span) for span in spans if span.kind in PII_TYPES
        ] == find_expected_spans(texts[doc_id]), texts[doc_id][:99]
        assert text == redact_spans(texts[doc_id], spans)


def test_bootstrap_learns_unseen_identifier_formats_from_seed_contexts(spark):
    badges = [f"ZX-{i}0017" for i in range(7)]
    texts = [f"Please contact user{i}@example.org today" for i in range(40)]
    texts += [f"Please contact {badge} today" for badge in badges]
    texts += [f"Badge {badge} opened door" for badge in [*badges, "QQ/99/41"]]
    texts += ["Later QQ/99/41 left", "password: hunter2222"]
    texts += [f"Order number AB{i}4455 shipped" for i in range(9)] + [
        "Order number 10.0.0.1 shipped"
    ] * 60
    texts += ["Please contact 2023-01-05 today"]
    actual = (
        pii.find_personal_data(make_documents_df(spark, list(enumerate(texts))))
        .select("text", "spans")
        .collect()
    )
    identifiers = [
        text[span.start : span.end]
        for text, spans in actual
        for span in spans
        if span.kind == "identifier"
    ]
    assert sorted(identifiers) == sorted([*badges, "QQ/99/41"] * 2 + ["hunter2222"])


def test_redacts_access_keys_known_values_and_adjacent_numbers(spark):
    text = f"A {'AKIA' + 'EXAMPLEX' * 2} b +1 (555) 555-0100 4111111111111111 c 4111111111111112 d STAFF-0042."
    bootstrap_fn = partial(
        pii.bootstrap, known=spark.sql("SELECT 'STAFF-0042' AS value")
    )
    (row,) = pii.redact(
        pii.find_personal_data(make_documents_df(spark, [(1, text)]), bootstrap_fn)
    ).collect()
    assert (
        row.text
        == "A [IDENTIFIER] b [IDENTIFIER] [IDENTIFIER] c 4111111111111112 d [IDENTIFIER]."
    )


def test_redacts_access_key_in_text_without_digits(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, f"Sign in with {'AKIA' + 'EXAMPLEX' * 2} today"),
            (2, "A task-force toured ASIA"),
        ],
    )
    actual = (
        pii.redact(pii.find_personal_data(docs_df)).select("doc_id", "text").collect()
    )
    assert dict(actual) == {
        1: "Sign in with [IDENTIFIER] today",
        2: "A task-force toured ASIA",
    }


def test_redacts_secret_assignments_regardless_of_value_format(spark):
    cases = {
        "password: correcthorsebattery": "password: [IDENTIFIER]",
        "Use PASSWD=abc, then leave.": "Use PASSWD=[IDENTIFIER], then leave.",
        '{"api_key": "größe!x","user":"kim"}': '{"api_key": "[IDENTIFIER]","user":"kim"}',
        "s3_secret = opensesame and token: 3.14159": "s3_secret = [IDENTIFIER] and token: [IDENTIFIER]",
        "token=abc&to=kim@example.org sent": "token=[IDENTIFIER] sent",
        "secret: kim@example.org.": "secret: [EMAIL].",
        "secret: (555) 555-0100 rings": "secret: [IDENTIFIER] rings",
        "The secretary: nobody knows the password": "The secretary: nobody knows the password",
    }
    result_df = pii.redact(
        pii.find_personal_data(make_documents_df(spark, list(enumerate(cases))))
    ).select("doc_id", "text")
    assert dict(result_df.collect()) == dict(enumerate(cases.values()))


def test_bootstrap_propagates_across_hops_while_confidence_is_high(spark):
    def make_patterns(hop, member):
        return [f"{hop} {member // 2}", *(f"{hop + 1} {pair}" for pair in range(20))]

    rows = [
        (40 * hop + member, hop == 0, make_patterns(hop, member))
        for hop in range(6)
        for member in range(40)
    ]
    mentions_df = spark.createDataFrame(
        rows, "instance long, is_seed boolean, patterns array<string>"
    )
    assert pii.bootstrap(mentions_df).instances.count() == len(rows)


def test_sample_matches_brute_force_without_python_udfs(spark):
    result_df = queries.personal_data(spark, sample_dir("sf0.01"))
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
    actual = {row.doc_id: row for row in result_df.collect()}
    for document in load_sample_rows("documents"):
        row, spans = actual[document["doc_id"]], find_expected_spans(document["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_TYPES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(PII_TYPES)
        ] == serialized_spans
        assert not row.spans or re.search("[0-9@]", document["text"])
