import re
from collections import Counter

from spokeflow.llm import quality, queries
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    load_sample_rows,
    canonicalize_rows,
)
from tests.support import sample_dir

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    rows = make_edge_case_rows("p q r s t", "p q r s t", "x x x x x", "x x x x x x")
    metrics_df = quality.add_quality_metrics(make_documents_df(spark, rows))
    assert canonicalize_rows(
        metrics_df.select("doc_id", *BASE_METRICS).collect()
    ) == canonicalize_rows((i, *compute_expected_metrics(text)) for i, text in rows)
    assert quality.add_quality_metrics(make_documents_df(spark, [])).collect() == []


def test_computes_sample_metrics_once_and_rejects_low_quality_documents(spark):
    result_df = queries.quality_ledger(spark, sample_dir("sf0.01"))
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    actual = {row.doc_id: row for row in result_df.collect()}
    for document in load_sample_rows("documents"):
        row, expected = actual[document["doc_id"]], compute_expected_metrics(
            document["text"]
        )
        assert row[1:6] == expected
        assert row.base_failed == (
            expected[0] < 10 or 100 * expected[4] > 20 * expected[0]
        )
        assert not (row.base_failed and row.kept)
    labelled_rows = [
        (actual[label["doc_id"]], label["quality"])
        for label in load_sample_rows("labels")
    ]
    label_matches = [
        row.kept == quality_label
        for row, quality_label in labelled_rows
        if not row.base_failed
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)


def test_policies_and_ablations_require_only_stored_metrics(spark, tmp_path):
    bullets = "\n".join(f"- {generate_text(line, 9)}" for line in range(6))
    texts = [
        generate_text(1, 10),
        generate_text(1, 9),
        generate_text(2, 50).upper(),
        "TOO SHORT",
        bullets,
        None,
    ]
    metrics_df = quality.write_quality_metrics(
        make_documents_df(spark, list(enumerate(texts))), str(tmp_path / "ledger")
    )
    assert "text" not in metrics_df.columns

    def get_retained_ids(policy):
        return sorted(
            row.doc_id
            for row in quality.apply_policy(metrics_df, policy).filter("kept").collect()
        )

    assert get_retained_ids(quality.BASE_POLICY) == [0, 2, 4]
    assert get_retained_ids(quality.STANDARD_POLICY) == [0, 4]
    assert get_retained_ids(quality.STRICT_POLICY) == [0]
    ablations = {
        row.rule: row[2:]
        for row in quality.compute_rule_ablations(metrics_df).collect()
    }
    assert ablations["too_short"] == (3, 2, 9, quality.RULE_BITS["too_short"])
    assert ablations["shouting"] == (2, 1, 50, quality.RULE_BITS["shouting"])
    assert ablations["bullet_list"] == (1, 0, 0, quality.RULE_BITS["bullet_list"])
    assert ablations["very_long"] == (0, 0, 0, None)
