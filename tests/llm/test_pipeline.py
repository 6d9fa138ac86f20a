"""Tests for the corpus pipeline on documents with injected test cases. All PII is synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from starcast.llm.staging import store
from starcast.runtime import literal_table
from tests.failures import Interrupted, stop_after_writing
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_docs_df,
    unpack_token_ids,
    prose,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_handles_injected_cases_and_preserves_clean_documents(
    spark, tmp_path
):
    languages = list(SYLLABLES) * 20
    clean_texts = {
        doc_id: prose(200, doc_id, language)
        for doc_id, language in enumerate(languages)
    }
    shared_passage = prose(55, 700)
    unique_texts = [prose(100, seed) for seed in (701, 702, 703)]
    injected_texts = {
        100: "12345 ???",
        101: None,
        110: clean_texts[0],
        111: clean_texts[3].upper() + " One more word.",
        120: f"{unique_texts[0]}<{shared_passage}>",
        121: f"{unique_texts[1]}({shared_passage})",
        130: f"{unique_texts[2]} Ask Dr. Okafor, at ada@example.org. Okafor knows.",
    }
    texts = clean_texts | injected_texts
    rows = [
        (key, text, dict(enumerate(languages)).get(key), "web", text and len(text))
        for key, text in texts.items()
    ]
    expected_changes = [
        {100: None, 101: None},
        {110: None, 111: None},
        {120: f"{unique_texts[0]}<>", 121: f"{unique_texts[1]}()"},
        {130: f"{unique_texts[2]} Ask Dr. [NAME], at [EMAIL]. [NAME] knows."},
    ]
    docs_df = literal_table(spark, rows, SCHEMA)
    for (name, stage), changes in zip(corpus_pipeline.STAGES, expected_changes):
        input_df, docs_df = docs_df, store(stage(spark, docs_df, str(tmp_path)))
        texts = {
            key: text for key, text in (texts | changes).items() if text is not None
        }
        assert docs_df.dtypes == input_df.dtypes, name
        assert {row.doc_id: row.text for row in docs_df.collect()} == texts, name
        assert docs_df.filter(
            "n_chars != length(text) OR source != 'web'"
        ).isEmpty(), name
    packed_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    expected = {
        key: [*brute_force.reference_token_ids("word_bpe_49k.json", text), 1]
        for key, text in texts.items()
    }
    assert {row.doc_id: unpack_token_ids(row.ids) for row in packed_rows} == expected


@pytest.mark.parametrize(
    ("rows", "kept"),
    [([], set()), (EDGE_CASE_ROWS, {3, 5, 8, 10, 50, 51, None})],
    ids=["empty", "odd"],
)
def test_pipeline_end_to_end(spark, tmp_path, rows, kept):
    make_docs_df(spark, rows).selectExpr("*", "'aa' AS lang").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    ]
    assert {row.doc_id for row in packed_df.collect()} == kept


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", []),
        ("near_dedup", [1, 2, 3]),
        ("suffix_dedup", [1, 2, 3, 3, None]),
        ("pii", [1, 2, 3, 3, None]),
        ("packing", [1, 2, 3, 3, None]),
    ],
)
def test_each_stage_handles_nulls_in_every_column(spark, tmp_path, name, kept):
    texts = [
        (1, None),
        (2, ""),
        (3, "A short text."),
        (3, "A short text."),
        (None, "A short text."),
    ]
    docs_df = literal_table(spark, [(*row, None, None, None) for row in texts], SCHEMA)
    rows = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in rows) == Counter(kept)


def test_interrupted_run_resumes_and_new_input_invalidates_checkpoints(
    spark, tmp_path, monkeypatch
):
    calls = []
    input_path = f"{tmp_path}/documents.parquet"

    def make_add_stage(amount):
        def stage(spark, docs, sf_dir):
            calls.append(amount)
            return docs.selectExpr(f"id + {amount} AS id")

        return f"add_{amount}", stage

    def run_pipeline():
        return sorted(
            row.id
            for row in corpus_pipeline.run(
                spark, str(tmp_path), f"{tmp_path}/work"
            ).collect()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_add_stage(10), make_add_stage(100)]
    )
    spark.range(2).write.parquet(input_path)
    with stop_after_writing("add_10"), pytest.raises(Interrupted):
        run_pipeline()
    # Simulate partial output from a stage that was interrupted mid-write.
    spark.range(7).write.parquet(f"{tmp_path}/work/add_100/v00000001")
    assert run_pipeline() == run_pipeline() == [110, 111] and calls == [10, 100]
    spark.range(2, 3).write.parquet(input_path, mode="append")
    assert run_pipeline() == [110, 111, 112] and calls == [10, 100, 10, 100]
