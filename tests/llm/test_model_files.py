"""Tests that saving and loading a model preserves its predictions. Low-quality texts and PII are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest

from starcast.llm.language import LanguageModel, LanguageSettings
from starcast.llm.pii import PiiTagger, default_tagger
from starcast.llm.quality_classifier import ClassifierSettings, QualityClassifier
from starcast.llm.sampling import SampleLimits
from starcast.runtime import literal_table
from tests.llm.corpora import SYLLABLES, prose

SAMPLE = SampleLimits(rows=100, bytes=1 << 20)
TEXTS = [
    "",
    "$$$ 12",
    "Ask Dr. Okafor. Okafor knows.",
    *(prose(20, 99, language) for language in SYLLABLES),
]


@pytest.mark.parametrize("n_each", [0, 8])
def test_language_model_round_trip(spark, tmp_path, n_each):
    rows = [
        (prose(40, seed, language), language)
        for language in SYLLABLES
        for seed in range(n_each)
    ]
    settings = LanguageSettings(
        SAMPLE, bucket_bits=10, steps=300, threshold_range=(0.4, 0.7)
    )
    fitted = LanguageModel.fit(
        literal_table(spark, rows, "text string, lang string"), settings
    )
    fitted.save(spark, str(tmp_path))
    loaded = LanguageModel.load(spark, str(tmp_path))
    assert (loaded.settings, loaded.languages, loaded.threshold) == (
        settings,
        fitted.languages,
        fitted.threshold,
    )
    assert list(map(loaded.predict, TEXTS)) == list(map(fitted.predict, TEXTS))


def test_loads_latest_complete_classifier_version(spark, tmp_path):
    rows = [
        (prose(40, seed).replace(" ", " " if seed % 2 else "$$$ "), seed % 2)
        for seed in range(60)
    ]
    settings = ClassifierSettings(SAMPLE, bucket_bits=10)
    fitted = QualityClassifier.fit(
        literal_table(spark, rows, "text string, quality int"), settings
    )
    replace(fitted, bias=fitted.bias + 1).save(spark, str(tmp_path))
    fitted.save(spark, str(tmp_path))
    (tmp_path / "v00000003").mkdir()
    loaded = QualityClassifier.load(spark, str(tmp_path))
    assert loaded.settings == settings
    assert all(
        loaded.margin(text.encode()) == fitted.margin(text.encode()) for text in TEXTS
    )


def test_pii_tagger_round_trip(spark, tmp_path):
    default_tagger().save(spark, str(tmp_path))
    loaded = PiiTagger.load(spark, str(tmp_path))
    assert loaded.kinds == default_tagger().kinds
    assert loaded.spans(TEXTS) == default_tagger().spans(TEXTS) and any(
        loaded.spans(TEXTS)
    )


def test_load_rejects_empty_directory_and_wrong_model_type(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LanguageModel.load(spark, str(tmp_path))
    PiiTagger.fit([]).save(spark, str(tmp_path))
    with pytest.raises(ValueError, match="not a language model"):
        LanguageModel.load(spark, str(tmp_path))
