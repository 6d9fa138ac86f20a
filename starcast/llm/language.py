"""Language identification from averaged embeddings of hashed subwords (Joulin et al., EACL 2017).

Each text is represented by the mean embedding of its words' character n-grams and classified by a linear softmax.
Both layers are trained by stochastic gradient descent on a bounded sample. Each step uses an excerpt with a random
offset and length, so that the model also handles short texts. A holdout set is used to calibrate the softmax
temperature and the confidence threshold below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from starcast.llm import documents
from starcast.llm.calibration import fit_temperature, softmax
from starcast.llm.hashing import run_starts
from starcast.llm.model_files import load_fields, save_fields
from starcast.llm.sampling import SampleLimits, sample_texts

UNDETERMINED = "und"

# Hold out every nth sampled text of each language for calibration.
HOLDOUT_INTERVAL = 4
CALIBRATION_EXCERPTS = 3000
EXCERPT_CHARACTERS = (6, 600)

# The prime nearest to 2**32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for model size, training and the rejection threshold.

    The threshold is calibrated to reject a fraction ``false_rejections`` of the correctly classified holdout texts,
    then clipped to ``threshold_range``. A higher threshold would reject texts with a quotation or footer in another
    language. The ``sample`` budget is split equally across languages.
    """

    sample: SampleLimits = SampleLimits(rows=4000, bytes=24 << 20)
    longest_subword: int = 4
    bucket_bits: int = 18
    dimensions: int = 16
    steps: int = 20_000
    learning_rate: float = 1.0
    false_rejections: float = 0.002
    threshold_range: tuple[float, float] = (0.5, 0.6)
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Its size depends only on the settings and the number of languages."""

    settings: LanguageSettings
    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: LanguageSettings = LanguageSettings(),
        text_col: str = "text",
        label_col: str = "lang",
    ) -> LanguageModel:
        """Train on labelled rows whose text contains a letter. If there are none, the model has no languages."""
        label = documents.quoted_column(label_col).cast("string").alias("label")
        labelled_df = docs.select(
            documents.text_bytes(text_col).alias("text"), label
        ).dropna()
        sample = sample_texts(labelled_df, settings.sample, balance_by="label")
        texts_by_language: dict[str, list[str]] = {}
        for text, language in sample:
            if any(map(str.isalpha, decoded := text.decode(errors="replace"))):
                texts_by_language.setdefault(language, []).append(decoded)
        languages = tuple(sorted(texts_by_language))
        training, holdout = [], []
        for label_id, language in enumerate(languages):
            for position, text in enumerate(texts_by_language[language], start=1):
                (training if position % HOLDOUT_INTERVAL else holdout).append(
                    (text, label_id)
                )

        rng = np.random.default_rng(settings.seed)
        # Initialise embeddings to zero so that unseen subwords add no evidence and lower the confidence.
        embeddings = np.zeros(
            (1 << settings.bucket_bits, settings.dimensions), np.float32
        )
        output = rng.normal(
            0, settings.dimensions**-0.5, (settings.dimensions, len(languages))
        ).astype(np.float32)
        model = cls(
            settings,
            languages,
            embeddings,
            output,
            threshold=settings.threshold_range[0],
        )
        if len(languages) < 2:
            return model
        model._descend(_sample_excerpts(training, rng))
        return model._calibrated(holdout, rng) if holdout else model

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, including its settings and calibration, as a new version in ``folder``."""
        save_fields(spark, folder, "language model", self)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load the latest model version from ``folder``."""
        fields = load_fields(spark, folder, "language model")
        settings = fields.pop("settings")
        settings |= {
            "sample": SampleLimits(**settings["sample"]),
            "threshold_range": tuple(settings["threshold_range"]),
        }
        return cls(
            LanguageSettings(**settings), tuple(fields.pop("languages")), **fields
        )

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``lang_pred``, its probability ``score``, and ``rejected`` (score below the threshold).

        Predictions use the full text and no other column. Texts that are null or have no letters are labelled ``und``
        with score 0 and rejected, as are all texts if the model has no languages. Ties are broken by label sort order.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return documents.annotate(
            docs,
            lambda texts: [
                broadcast_model.value.predict(text.decode(errors="replace"))
                for text in texts
            ],
            "lang_pred string, score double, rejected boolean",
            documents.text_bytes(text_col),
        )

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Return ``(lang_pred, score, rejected)`` for a single text; see ``identify``."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        probabilities = softmax(self._logits(text) / self.temperature)
        score = float(probabilities.max())
        return self.languages[probabilities.argmax()], score, score < self.threshold

    def _logits(self, text: str) -> np.ndarray:
        buckets, frequencies = subword_frequencies(text, self.settings)
        return (
            frequencies @ self.embeddings.take(buckets, axis=0) @ self.output
        ).astype(np.float64)

    def _descend(self, examples: Iterator[tuple[str, int]]) -> None:
        for learning_rate, (text, label) in zip(
            np.linspace(self.settings.learning_rate, 0, self.settings.steps), examples
        ):
            buckets, frequencies = subword_frequencies(text, self.settings)
            subword_embeddings = self.embeddings.take(buckets, axis=0)
            hidden = frequencies @ subword_embeddings
            error = softmax(hidden @ self.output)
            error[label] -= 1
            error *= learning_rate
            self.embeddings[buckets] = subword_embeddings - np.outer(
                frequencies, self.output @ error
            )
            self.output[:] -= np.outer(hidden, error) / max(1, hidden @ hidden)

    def _calibrated(
        self, holdout: Sequence[tuple[str, int]], rng: np.random.Generator
    ) -> LanguageModel:
        examples = [
            *holdout,
            *islice(_sample_excerpts(holdout, rng), CALIBRATION_EXCERPTS),
        ]
        logits = np.array([self._logits(text) for text, _ in examples])
        labels = np.array([label for _, label in examples])
        temperature = fit_temperature(logits, labels)
        full_text_probs = softmax(logits[: len(holdout)] / temperature)
        confidences = full_text_probs.max(axis=1)[
            full_text_probs.argmax(axis=1) == labels[: len(holdout)]
        ]
        quantile = (
            np.quantile(confidences, self.settings.false_rejections)
            if len(confidences)
            else 1.0
        )
        threshold = float(np.clip(quantile, *self.settings.threshold_range))
        return replace(self, temperature=temperature, threshold=threshold)


def subword_frequencies(
    text: str, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of a text's subwords and the relative frequency of each bucket.

    Words are lowercased runs of letters. A subword may start or end with a word boundary, but never spans one.
    """
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(characters)
    code_points = (characters.view(np.uint32) * is_letter)[
        is_letter | run_starts(is_letter)
    ]
    is_letter = code_points != 0
    hashes = (code_points + 1) * _MULTIPLIER
    within_word = np.ones(len(code_points), bool)
    subwords = [hashes[is_letter]]
    for length in range(2, min(settings.longest_subword, len(code_points)) + 1):
        hashes = (
            (hashes ^ hashes >> 15)[:-1] + code_points[length - 1 :]
        ) * _MULTIPLIER
        subwords.append(hashes[within_word[:-1]])
        within_word = within_word[:-1] & is_letter[length - 1 :]
    buckets = np.sort(np.concatenate(subwords) >> 32 - settings.bucket_bits)
    bounds = np.append(np.flatnonzero(run_starts(buckets)), len(buckets))
    return buckets[bounds[:-1]], (bounds[1:] - bounds[:-1]).astype(np.float32) / max(
        len(buckets), 1
    )


def _sample_excerpts(
    examples: Sequence[tuple[str, int]], rng: np.random.Generator
) -> Iterator[tuple[str, int]]:
    """Yield random labelled excerpts indefinitely, trimmed to whole words where possible."""
    while True:
        text, label = examples[rng.integers(len(examples))]
        length = int(np.exp(rng.uniform(*np.log(EXCERPT_CHARACTERS))))
        start = rng.integers(max(len(text) - length, 0) + 1)
        words = text[start : start + length].split(" ")
        whole_words = words[int(start > 0) : len(words) - (start + length < len(text))]
        yield " ".join(whole_words or words), label
