"""Tests for language identification: held-out accuracy, calibration and rejection."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from starcast.llm import queries
from starcast.llm.language import LanguageModel, LanguageSettings, subword_frequencies
from starcast.llm.sampling import SampleLimits, sample_texts
from starcast.runtime import literal_table
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, make_docs_df, prose

FAST_SETTINGS = LanguageSettings(steps=4000)


@pytest.fixture(scope="module")
def labelled(spark):
    sizes = {"aa": 400, "bb": 20, "cc": 20}
    rows = [
        (prose(80, seed, language), language)
        for language, size in sizes.items()
        for seed in range(size)
    ]
    rows += [(None, "aa"), ("123", "digits"), (prose(9, 0), None)]
    return literal_table(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(labelled, FAST_SETTINGS)


def test_subwords_respect_word_boundaries_and_ignore_case_and_non_letters():
    subword_counts = Counter(
        word[start : start + length]
        for word in (" öl ", " a ", " öl ", " tasse ")
        for length in range(1, 5)
        for start in range(len(word) - length + 1)
        if word[start : start + length] != " "
    )
    _, frequencies = subword_frequencies("ÖL, a 42 öl...\nTasse", LanguageSettings())
    assert sorted(frequencies * subword_counts.total()) == pytest.approx(
        sorted(subword_counts.values())
    )


def test_sample_respects_limits_and_retains_rare_labels(spark):
    df = spark.range(9000).selectExpr(
        "binary(repeat(string(id % 6000), 9)) AS text", "id % 6000 < 20 AS rare"
    )
    sample = sample_texts(df, SampleLimits(rows=200, bytes=5000), balance_by="rare")
    assert (
        len(set(sample)) == len(sample) <= 200
        and 1000 < sum(len(text) for text, _ in sample) <= 5000
    )
    assert sum(is_rare for _, is_rare in sample) == 20


def test_fit_is_independent_of_partitioning(labelled, model):
    refitted = LanguageModel.fit(labelled.repartition(7), FAST_SETTINGS)
    assert (
        model.languages == tuple(SYLLABLES)
        and (refitted.embeddings == model.embeddings).all()
    )


def test_single_word_scores_are_calibrated(model):
    words = [
        (prose(1, 1000 + seed, lang), lang) for lang in SYLLABLES for seed in range(200)
    ]
    correct, scores = zip(
        *(
            (model.predict(word)[0] == lang, model.predict(word)[1])
            for word, lang in words
        )
    )
    assert np.mean(scores) == pytest.approx(np.mean(correct), abs=0.05)


def test_rejects_unknown_script_and_accepts_rare_language(model):
    assert model.predict("Съешь же ещё этих мягких французских булок, да выпей чаю")[2]
    assert model.predict(prose(30, 999, "cc"))[::2] == ("cc", False)


def test_handles_edge_case_rows(spark, model):
    rows = model.identify(make_docs_df(spark, EDGE_CASE_ROWS)).collect()
    assert Counter(row[:2] for row in rows) == Counter(EDGE_CASE_ROWS)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1 and row.key == 7
        else:
            assert row[-3:] == ("und", 0, True)


def test_fit_with_zero_or_one_language(spark, labelled):
    assert LanguageModel.fit(labelled.limit(0)).predict("some text") == ("und", 0, True)
    monolingual_model = LanguageModel.fit(labelled.where("lang = 'bb'"))
    assert monolingual_model.predict("some text") == ("bb", 1, False)
    assert monolingual_model.identify(make_docs_df(spark, [])).collect() == []


def test_held_out_accuracy(spark, medium):
    pdf = (
        queries.languages(spark, medium)
        .join(spark.read.parquet(f"{medium}/documents.parquet"), "doc_id")
        .toPandas()
    )
    held_out = pdf[pdf.held_out]
    assert len(pdf) == 1000 and 150 < len(held_out) < 250
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.98 and held_out.rejected.mean() < 0.02
