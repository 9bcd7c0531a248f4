import re

import corpus_pipeline
from spokeflow.llm.tables import DOCUMENT_TYPES
from tests.llm.samples import make_documents_df, make_edge_case_rows, load_sample_rows
from tests.support import sample_dir


def test_pipeline_applies_every_stage(spark, tmp_path):
    pieces = corpus_pipeline.run(spark, sample_dir("sf0.01"), str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == list(DOCUMENT_TYPES) for df in stage_dfs)
    high_quality, non_toxic, deduplicated, redacted = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs
    )
    assert (
        high_quality.keys()
        > non_toxic.keys()
        > deduplicated.keys()
        == redacted.keys()
        == {piece.doc_id for piece in pieces}
    )

    for label, min_retention, max_retention in ((0, 0.98, 1), (1, 0, 0.25)):
        labelled_ids = [
            row["doc_id"]
            for row in load_sample_rows("labels")
            if row["toxic"] == label and row["doc_id"] in high_quality
        ]
        assert (
            min_retention
            <= sum(doc_id in non_toxic for doc_id in labelled_ids) / len(labelled_ids)
            <= max_retention
        )
    assert len({row.text for row in deduplicated.values()}) == len(deduplicated)
    assert any("@" in row.text for row in deduplicated.values()) and not any(
        "@" in row.text for row in redacted.values()
    )
    assert all(row.n_chars == len(row.text) for row in redacted.values())
    assert all(
        redacted[doc_id] == row
        for doc_id, row in deduplicated.items()
        if not re.search("[0-9@]", row.text)
    )


def test_each_stage_handles_edge_cases_and_empty_input(spark):
    rows, ids_by_stage = make_edge_case_rows(), {}
    for name, stage in corpus_pipeline.STAGES:
        ids_by_stage[name] = [
            row.doc_id
            for row in stage(
                spark, make_documents_df(spark, rows), sample_dir("sf0.001")
            ).collect()
        ]
        assert (
            stage(spark, make_documents_df(spark, []), sample_dir("sf0.001")).collect()
            == []
        )
    assert {0, 1, 2, 3, 4}.isdisjoint(ids_by_stage["quality_rules"]) and ids_by_stage[
        "quality_rules"
    ].count(900) == 2
    assert len(ids_by_stage["toxicity"]) == len(ids_by_stage["pii"]) == len(rows)
    assert set(ids_by_stage["simhash_near_dedup"]) == set(dict(rows)) - {1, 2, 900}
    assert set(ids_by_stage["packing"]) == set(dict(rows))
