"""Text quality classifier: a support vector machine over naive Bayes features (NBSVM; Wang and Manning, ACL 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Each binary feature is scaled by its
log-count ratio between good and bad texts, using counts that Spark aggregates over all labelled training rows. A
linear SVM is then fitted to a bounded sample by dual coordinate descent (Hsieh et al., ICML 2008). A holdout set,
excluded from both steps, is used to calibrate the margins into probabilities.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from starcast.llm import documents
from starcast.llm.calibration import fit_sigmoid, sigmoid
from starcast.llm.hashing import PrefixHashes, distinct, run_starts, word_hashes
from starcast.llm.model_files import load_fields, save_fields
from starcast.llm.sampling import SampleLimits, sample_texts
from starcast.llm.staging import temporary_tables
from starcast.runtime import ship_package

SparseVector = tuple[np.ndarray, np.ndarray]

# One in HOLDOUT_INTERVAL labelled texts is held out for calibration, which requires MIN_HOLDOUT_SIZE per class.
HOLDOUT_INTERVAL = 5
MIN_HOLDOUT_SIZE = 3

# Word shapes: runs of lowercase letters (or non-ASCII bytes), uppercase letters and digits map to a, A and 0.
_SHAPES = bytes.maketrans(
    string.ascii_lowercase.encode()
    + bytes(range(128, 256))
    + string.ascii_uppercase.encode()
    + string.digits.encode(),
    b"a" * (26 + 128) + b"A" * 26 + b"0" * 10,
)


@dataclass(frozen=True)
class ClassifierSettings:
    """Hyperparameters for the quality classifier.

    ``sample`` limits the texts used for SVM training and calibration; it does not limit the feature counts.
    ``smoothing`` is added to every count, and ``cost`` trades off the hinge loss against L2 regularisation.
    """

    sample: SampleLimits = SampleLimits(rows=6000, bytes=24 << 20)
    longest_word_gram: int = 2
    longest_shape_gram: int = 3
    bucket_bits: int = 18
    smoothing: float = 2.0
    cost: float = 1.0
    max_epochs: int = 30
    tolerance: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted classifier with one weight per hash bucket. Weights include the log-count ratio and calibration."""

    settings: ClassifierSettings
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: ClassifierSettings = ClassifierSettings(),
        text_col: str = "text",
        label_col: str = "quality",
    ) -> QualityClassifier:
        """Train on rows labelled 0 or 1. With none, every score is 0.5; with only one class, scores skew towards it."""
        text = documents.text_bytes(text_col)
        label = documents.quoted_column(label_col)
        is_holdout = pmod(F.hash(text), lit(HOLDOUT_INTERVAL)) == 0
        labelled_df = (
            docs.filter(label.isin(0, 1))
            .select(text, label == 1, is_holdout)
            .toDF("text", "good", "held_back")
        )
        with temporary_tables(docs.sparkSession) as materialize:
            labelled_df = materialize(labelled_df)
            counts = class_counts(labelled_df.filter("NOT held_back"), settings)
            sample = sample_texts(labelled_df, settings.sample)
        train_examples = [
            (text, is_good) for text, is_good, held_out in sample if not held_out
        ]
        model = cls._separating(train_examples, counts, settings)
        return model._calibrated(
            [(text, is_good) for text, is_good, held_out in sample if held_out]
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save this classifier and its settings as a new version in ``folder``."""
        save_fields(spark, folder, "quality classifier", self)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityClassifier:
        """Load the latest classifier version from ``folder``."""
        fields = load_fields(spark, folder, "quality classifier")
        settings = fields.pop("settings")
        return cls(
            ClassifierSettings(SampleLimits(**settings.pop("sample")), **settings),
            **fields,
        )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``score``, the probability of label 1 given only the full text. Null is treated as empty."""
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        return documents.annotate(
            docs,
            lambda texts: [(sigmoid(model_bc.value.margin(text)),) for text in texts],
            "score double",
            documents.text_bytes(text_col),
        )

    def margin(self, text: bytes) -> float:
        """Return the log-odds that ``text`` is of good quality."""
        buckets, values = extract_ngram_features(text, self.settings)
        return float(self.weights[buckets] @ values + self.bias)

    @classmethod
    def _separating(
        cls,
        examples: Sequence[tuple[bytes, bool]],
        counts: np.ndarray,
        settings: ClassifierSettings,
    ) -> QualityClassifier:
        totals = counts.sum(axis=1, keepdims=True)
        vectors = []
        for text, is_good in examples:
            # Use leave-one-out counts; otherwise n-grams unique to this text would leak its label.
            buckets, values = extract_ngram_features(text, settings)
            ratios = log_count_ratios(
                counts[:, buckets] - [[not is_good], [is_good]],
                totals,
                settings.smoothing,
            )
            vectors.append((buckets, (values * ratios).astype(np.float32)))
        weights, bias = dual_coordinate_descent(
            vectors, [1 if is_good else -1 for _, is_good in examples], settings
        )
        return cls(
            settings,
            weights * log_count_ratios(counts, totals, settings.smoothing),
            bias,
        )

    def _calibrated(self, examples: Sequence[tuple[bytes, bool]]) -> QualityClassifier:
        labels = np.array([is_good for _, is_good in examples], bool)
        if min(labels.sum(), (~labels).sum()) < MIN_HOLDOUT_SIZE:
            return self
        slope, intercept = fit_sigmoid(
            np.array([self.margin(text) for text, _ in examples]), labels
        )
        return (
            replace(
                self, weights=slope * self.weights, bias=slope * self.bias + intercept
            )
            if slope > 0
            else self
        )


def extract_ngram_features(text: bytes, settings: ClassifierSettings) -> SparseVector:
    """Hash a text's n-grams into a sparse vector: word n-grams in the lower half, word-shape n-grams in the upper.

    Binary features cannot capture repetition, so each shape also encodes whether its word repeats the previous word
    and whether that bigram occurred earlier. Each half is L2-normalised, so the few shape features carry as much
    weight in a long text as in a short one.
    """
    words = word_hashes(text.lower())
    classes = np.frombuffer(text.translate(_SHAPES), np.uint8)
    shapes = word_hashes(classes[run_starts(classes)].tobytes())
    bigrams = PrefixHashes(words).windows(2)
    order = np.argsort(bigrams, kind="stable")
    shapes[1 + order[~run_starts(bigrams[order])]] += 1
    shapes[~run_starts(words)] += 2

    feature_groups = (words, settings.longest_word_gram), (
        shapes,
        settings.longest_shape_gram,
    )
    buckets = []
    values = []
    group_bits = settings.bucket_bits - 1
    for group_idx, (tokens, max_n) in enumerate(feature_groups):
        prefixes = PrefixHashes(tokens)
        ngrams = np.concatenate([prefixes.windows(n) for n in range(1, max_n + 1)])
        buckets.append(
            distinct((ngrams >> 64 - group_bits).astype(np.int32))
            + (group_idx << group_bits)
        )
        values.append(np.full(len(buckets[-1]), 1 / math.sqrt(len(buckets[-1]) or 1)))
    return np.concatenate(buckets), np.concatenate(values)


def class_counts(labelled_df: DataFrame, settings: ClassifierSettings) -> np.ndarray:
    """Return each bucket's document frequency in bad (row 0) and good (row 1) texts, given ``(text, good)`` rows."""
    ship_package(labelled_df.sparkSession)
    texts_df = documents.repartition_if_small(labelled_df.select("text", "good"))
    partial_df = texts_df.mapInArrow(
        partial(_count_partition, settings=settings), "bucket long, bad long, good long"
    )
    bucket_totals = partial_df.groupBy("bucket").sum("bad", "good").toArrow()
    buckets, *counts_by_class = (column.to_numpy() for column in bucket_totals.columns)
    counts = np.zeros((2, 1 << settings.bucket_bits), np.int64)
    counts[:, buckets] = counts_by_class
    return counts


def _count_partition(
    batches: Iterator[pa.RecordBatch], settings: ClassifierSettings
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << settings.bucket_bits), np.int64)
    for batch in batches:
        for text, is_good in zip(batch["text"], batch["good"].to_pylist()):
            counts[int(is_good), extract_ngram_features(text.as_py(), settings)[0]] += 1
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "bucket": seen_buckets,
            "bad": counts[0, seen_buckets],
            "good": counts[1, seen_buckets],
        }
    )


def log_count_ratios(
    counts: np.ndarray, totals: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the log ratio of each bucket's relative frequency in good texts to that in bad texts.

    Smoothing is proportional to class size, so unseen buckets get exactly 0.
    """
    class_shares = (totals + 1) / (totals + 1).sum()
    log_bad, log_good = np.log(counts / class_shares + 2 * smoothing)
    return log_good - log_bad


def dual_coordinate_descent(
    vectors: Sequence[SparseVector], labels: Sequence[int], settings: ClassifierSettings
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the hinge loss.

    Labels are +1 or -1. Each step solves exactly for one example's dual variable. Training stops early once no
    projected gradient exceeds the tolerance for a full epoch.
    """
    weights = np.zeros(1 << settings.bucket_bits)
    bias = 0.0
    duals = [0.0] * len(vectors)
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.max_epochs):
        max_violation = 0.0
        for i in rng.permutation(len(vectors)).tolist():
            (buckets, values), label = vectors[i], labels[i]
            gradient = label * (float(weights.take(buckets) @ values) + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), settings.cost)
            if delta := label * (dual - duals[i]):
                weights[buckets] += delta * values
                bias, duals[i], max_violation = (
                    bias + delta,
                    dual,
                    max(max_violation, abs(gradient)),
                )
        if max_violation <= settings.tolerance:
            break
    return weights, bias
