"""Detect and redact personally identifiable information (PII).

Regex patterns detect PII with a recognisable format. A skip-chain conditional random field (CRF) adds
context-dependent entities, such as names and secrets, and labels their other mentions anywhere in the same document.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched, islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from starcast.llm import documents
from starcast.llm.crf import SkipChainCrf
from starcast.llm.hashing import run_starts
from starcast.llm.model_files import load_fields, save_fields
from starcast.llm.pii_examples import generate_synthetic_examples
from starcast.llm.pii_features import BUCKET_BITS, Tokens, tokenize
from starcast.llm.pii_patterns import Span, find_pattern_spans

TEXTS_PER_BATCH = 32


@dataclass(frozen=True)
class PiiTagger:
    """A fitted CRF and the PII kinds for its labels, numbered from 1. Label 0 is non-PII text."""

    field: SkipChainCrf
    kinds: tuple[str, ...]

    @classmethod
    def fit(
        cls, examples: Iterable[tuple[str, Sequence[Span]]], max_examples: int = 20_000
    ) -> PiiTagger:
        """Train on up to ``max_examples`` ``(text, spans)`` pairs."""
        examples = list(islice(examples, max_examples))
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        batches = []
        for batch in batched(examples, TEXTS_PER_BATCH):
            tokens = tokenize([text for text, _ in batch])
            labels = np.zeros(len(tokens.texts), np.intp)
            for text_idx, (_, spans) in enumerate(batch):
                for span in spans:
                    labels[_overlapping_tokens(tokens, text_idx, span)] = (
                        kinds.index(span.kind) + 1
                    )
            batches.append((tokens.graph, labels))
        return cls(SkipChainCrf.fit(batches, 1 << BUCKET_BITS, len(kinds) + 1), kinds)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save this tagger as a new version in ``folder``. Stores hashed feature weights but no training examples."""
        save_fields(spark, folder, "personal data tagger", self.field, kinds=self.kinds)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PiiTagger:
        """Load the latest tagger version from ``folder``."""
        params = load_fields(spark, folder, "personal data tagger")
        kinds = tuple(params.pop("kinds"))
        return cls(SkipChainCrf(**params), kinds)

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's regex spans, then its CRF spans, by kind and start. CRF spans overlap no other span."""
        spans_by_text = [find_pattern_spans(text) for text in texts]
        tokens = tokenize(texts)
        marginals = self.field.marginals(tokens.graph)
        candidates = np.flatnonzero(marginals[0] < 0.5)
        labels = np.zeros(len(tokens.texts), np.intp)
        labels[candidates] = marginals[:, candidates].argmax(axis=0)
        for text_idx, spans in enumerate(spans_by_text):
            for span in spans:
                labels[_overlapping_tokens(tokens, text_idx, span)] = 0
        first_tokens = np.flatnonzero(run_starts(labels) | run_starts(tokens.texts))
        last_tokens = np.append(first_tokens[1:], len(labels)) - 1
        for label, kind in enumerate(self.kinds, start=1):
            for run in np.flatnonzero(labels[first_tokens] == label):
                start = int(tokens.starts[first_tokens[run]])
                end = int(tokens.ends[last_tokens[run]])
                spans_by_text[tokens.texts[first_tokens[run]]].append(
                    Span(kind, start, end)
                )
        return spans_by_text

    def find(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``spans``, an array of ``(kind, start, end)`` over the full text, in ``spans()`` order.

        Null or empty text has no spans. Rows are labelled independently, without a shuffle.
        """
        tagger_bc = docs.sparkSession.sparkContext.broadcast(self)
        return documents.annotate(
            docs,
            lambda texts: zip(
                tagger_bc.value.spans([text.decode(errors="replace") for text in texts])
            ),
            "spans array<struct<kind: string, start: long, end: long>>",
            documents.text_bytes(text_col),
        )

    def redact(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace each PII span with its kind, e.g. ``[EMAIL]``. Null texts and other columns are unchanged."""
        tagger_bc = docs.sparkSession.sparkContext.broadcast(self)

        def redact_batch(batch: list[bytes]) -> documents.Rows:
            texts = [text.decode(errors="replace") for text in batch]
            return [
                (mask_spans(text, spans) if spans else None,)
                for text, spans in zip(texts, tagger_bc.value.spans(texts))
            ]

        return documents.rewrite_texts(docs, redact_batch, text_col)


@cache
def default_tagger(n_examples: int = 2400) -> PiiTagger:
    """Train a tagger on synthetic names, secrets, account numbers, local phone numbers and street addresses."""
    return PiiTagger.fit(generate_synthetic_examples(n_examples))


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder. Overlapping spans are merged under the first span's placeholder."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _overlapping_tokens(tokens: Tokens, text_idx: int, span: Span) -> slice:
    """Return the slice of tokens that overlap ``span`` in the text at ``text_idx``."""
    low, high = np.searchsorted(tokens.texts, [text_idx, text_idx + 1])
    first = np.searchsorted(tokens.ends[low:high], span.start, side="right")
    return slice(low + first, low + np.searchsorted(tokens.starts[low:high], span.end))
