"""Tests for PII detection and redaction. All names, addresses, numbers and secrets are synthetic."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import queries
from starcast.llm.crf import SkipChainCrf, TokenGraph
from starcast.llm.pii import PiiTagger, default_tagger, mask_spans
from starcast.llm.pii_examples import generate_synthetic_examples
from starcast.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, make_docs_df, prose, read_texts

FRAGMENTS = [
    *"a@.+- (é٣0",
    "x@y.z",
    "1.2.",
    "255",
    "256",
    "+49 30",
    "4111 1111 ",
    "1111",
    "4111111111111111",
]
FILLER = prose(300, seed=1)


def redact_text(text, tagger=None):
    return mask_spans(text, (tagger or default_tagger()).spans([text])[0])


def without_skip_edges(tagger):
    return replace(tagger, field=replace(tagger.field, skip=0 * tagger.field.skip))


def f1_score(tagger):
    texts, gold_spans = zip(*generate_synthetic_examples(400, seed=99))
    pred = {
        (i, span)
        for i, spans in enumerate(tagger.spans(texts))
        for span in spans
        if span.kind in tagger.kinds
    }
    gold = {(i, span) for i, spans in enumerate(gold_spans) for span in spans}
    return 2 * len(pred & gold) / (len(pred) + len(gold))


@settings(deadline=None, max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_brute_force(text):
    assert find_pattern_spans(text) == brute_force.pii_pattern_spans(text)


def test_patterns_scan_long_character_runs_in_linear_time():
    text = (
        f"{'a' * 300_000} @ {'7' * 300_000}.1.1.1 {'0' * 5000}9.1.1.1 +1{' ' * 300_000}"
    )
    assert [span.kind for span in find_pattern_spans(text)] == ["ip"]


def test_belief_propagation_gives_exact_marginals_on_tree():
    """Check marginals on a graph of two two-token chains joined by one skip edge."""
    crf = SkipChainCrf(
        *(
            np.random.default_rng(seed).normal(size=(n_rows, 3))
            for seed, n_rows in enumerate((4, 3, 3))
        )
    )
    expected = np.zeros((3, 4))
    for labels in product(range(3), repeat=4):
        edge_score = (
            crf.chain[labels[:2]]
            + crf.chain[labels[2:]]
            + crf.skip[labels[0], labels[3]]
        )
        expected[labels, range(4)] += np.exp(
            crf.unary[range(4), labels].sum() + edge_score
        )
    graph = TokenGraph(*map(np.array, ([[0, 1, 2, 3]], [0, 2], [0], [3])))
    np.testing.assert_allclose(
        crf.marginals(graph), expected / expected.sum(axis=0), rtol=1e-5
    )


def test_skip_edges_improve_held_out_f1():
    assert (
        f1_score(default_tagger())
        > 0.9
        > f1_score(without_skip_edges(default_tagger())) + 0.15
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Please ask Dr. Ada Okafor about it.", "Please ask Dr. [NAME] about it."),
        (
            "\U0001f31f Sehr geehrte Frau Müller, danke.",
            "\U0001f31f Sehr geehrte Frau [NAME], danke.",
        ),
        ('Set api_key = "k3Xr9q0PzL7mW2vB" first.', 'Set api_key = "[SECRET]" first.'),
        ("She lives at 14 Alder Street with us.", "She lives at [ADDRESS] with us."),
        ("Pay to IBAN DE00123456789012345678 today.", "Pay to IBAN [ACCOUNT] today."),
        ("Or call 555-0142 at noon.", "Or call [LOCAL_PHONE] at noon."),
        ("Mail 10.0.0.1@example.org or +1 (555) 555-0100.", "Mail [EMAIL] or [PHONE]."),
        ("In 1998 the Blue River rose by 3.5 metres. Call it luck.", None),
    ],
)
def test_redacts_example_sentences(text, expected):
    assert redact_text(text) == (expected or text)


@pytest.mark.parametrize("n_mentions", [1, 200])
def test_context_cue_propagates_to_all_mentions_within_document(n_mentions):
    before = f"Okafor left. {FILLER} "
    cue = "We met Dr. Okafor there. "
    after = "Then OKAFOR spoke. " * n_mentions
    assert redact_text(before + cue + after).count("[NAME]") == n_mentions + 2
    assert (
        redact_text(before + cue + after, without_skip_edges(default_tagger())).count(
            "[NAME]"
        )
        == 1
    )
    assert list(
        map(len, default_tagger().spans([before, "Dr.", "Okafor", "", cue, after]))
    ) == [0, 0, 0, 0, 1, 0]


def test_tagger_learns_entity_types_from_training_examples():
    examples = [
        (f"see ticket #{number} of {number + 1}", [Span("ticket", 12, 16)])
        for number in range(1000, 1400)
    ]
    assert (
        redact_text("see ticket #7788 of 9900", PiiTagger.fit(examples))
        == "see ticket #[TICKET] of 9900"
    )
    assert redact_text("Dr. Okafor, a@b.c", PiiTagger.fit([])) == "Dr. Okafor, [EMAIL]"


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS[:3], EDGE_CASE_ROWS], ids=["empty", "no tokens", "odd"]
)
def test_rows_without_pii_are_unchanged(spark, rows):
    docs_df = make_docs_df(spark, rows)
    assert_same_rows(default_tagger().redact(docs_df), docs_df)
    assert [row.spans for row in default_tagger().find(docs_df).collect()] == [
        []
    ] * len(rows)


def test_query_preserves_pattern_spans_and_adds_tagger_spans(spark, medium):
    texts = read_texts(medium)
    docs_with_extra_spans = Counter()
    for row in queries.personal_data(spark, medium).collect():
        text = texts.pop(row.doc_id)
        spans = brute_force.pii_pattern_spans(text)
        serialized, counts = ",".join(
            ":".join(map(str, span)) for span in spans
        ), Counter(kind for kind, _, _ in spans)
        assert row[1:6] == (
            *(counts[kind] for kind in PATTERN_KINDS),
            sha256(serialized.encode()).hexdigest(),
        )
        assert row.spans.startswith(serialized) and row.spans.count(
            "secret"
        ) == text.count('token = "')
        docs_with_extra_spans[any(map(str.isdigit, text))] += row.spans != serialized
    assert (
        not texts
        and docs_with_extra_spans[True] > 10
        and docs_with_extra_spans[False] == 0
    )
