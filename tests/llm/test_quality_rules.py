"""Tests for the quality rule ledger, filtering policies and ablations. Low-quality texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from starcast.llm import quality_rules, queries, queries_sql
from starcast.llm.quality_rules import MINIMAL, STANDARD, STRICT, Rule
from starcast.runtime import literal_table
from tests.comparing import assert_same_rows, physical_plan, run_sql
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, make_docs_df, prose

LINES = [prose(9, seed) for seed in range(20)]

# Maps each rule to a text that fails only that rule.
EXAMPLES = {
    Rule(0): prose(50, 1),
    Rule.FEW_WORDS: prose(49, 1),
    Rule.REPEATED_PHRASES: f"{prose(26, 1)} {prose(26, 1)} {prose(50, 2)}",
    Rule.MANY_WORDS: prose(100_001, 1),
    Rule.ODD_WORD_LENGTH: " ".join(word * 3 for word in prose(60, 1).split()),
    Rule.MANY_SYMBOLS: prose(90, 1).replace(".", "##"),
    Rule.REPEATED_LINES: "\n".join(LINES[:15] + [LINES[0]] * 8),
    Rule.FEW_LETTERS: prose(60, 1).replace(" ", "1234 "),
    Rule.SHOUTING: prose(60, 1).upper(),
    Rule.BULLET_LIST: "\n".join(f"• {line}" for line in LINES),
    Rule.CUT_OFF_LINES: "\n".join(f"{line}.. " for line in LINES),
}


def test_metrics_match_brute_force_on_edge_cases_and_random_texts(spark):
    rng = random.Random(1)
    alphabet = ["a", "b", "A", "\U0001f31f", "|", "\xa0", " ", " ", "\n", "\r", "\x0b"]
    rows = EDGE_CASE_ROWS + [
        (100 + length, "".join(rng.choices(alphabet, k=length)))
        for length in range(300)
    ]
    rows += [(900 + length, "a " * length) for length in range(6)]
    ledger_rows = quality_rules.build_ledger(make_docs_df(spark, rows)).collect()
    expected = Counter(
        (doc_id, *brute_force.base_measurements(text)) for doc_id, text in rows
    )
    assert Counter(row[:6] for row in ledger_rows) == expected
    assert {row.failures for row in ledger_rows if not row.n_words} == {Rule.FEW_WORDS}


def test_each_rule_sets_its_own_bit_and_policies_apply_to_stored_ledger(
    spark, tmp_path
):
    assert set(Rule) <= set(EXAMPLES)
    docs_df = make_docs_df(
        spark, [(int(rule), text) for rule, text in EXAMPLES.items()]
    )
    ledger_df = quality_rules.write_ledger(docs_df, f"{tmp_path}/ledger")
    assert [row.doc_id for row in ledger_df.collect()] == [
        row.failures for row in ledger_df.collect()
    ]
    counts = (
        quality_rules.apply_policy(ledger_df, p).where("kept").count()
        for p in (MINIMAL, STANDARD, STRICT)
    )
    assert list(counts) == [9, 5, 1]


@pytest.mark.parametrize(
    "masks", [[], [*range(1024), *range(0, 1024, 3), 4, 4]], ids=["empty", "all"]
)
def test_ablation_reports_impact_of_each_rule(spark, masks):
    def passes_policy(mask):
        return (
            not mask & STANDARD.fatal
            and (mask & STANDARD.minor).bit_count() <= STANDARD.tolerated
        )

    report = quality_rules.ablate(
        literal_table(spark, list(zip(masks)), "failures long"), STANDARD
    ).collect()
    assert report == [
        (
            rule.name.lower(),
            sum(bool(mask & rule) for mask in masks),
            masks.count(rule),
            sum(
                passes_policy(mask & ~rule) and not passes_policy(mask)
                for mask in masks
            ),
            sum(passes_policy(mask) and bool(mask & rule) for mask in masks),
            STANDARD.version,
        )
        for rule in Rule
    ]


def test_policy_filter_tokenizes_once_without_python_udfs_or_shuffle(spark, small):
    ledger_df = quality_rules.build_ledger(
        spark.read.parquet(f"{small}/documents.parquet")
    )
    plan = physical_plan(quality_rules.apply_policy(ledger_df).where("kept"))
    assert plan.count("regexp_extract_all") == 1 and not any(
        node in plan for node in ("Python", "Arrow", "Exchange")
    )


def test_query_matches_reference_sql_and_labels(spark, medium):
    result_df = queries.rule_verdicts(spark, medium)
    expected = run_sql(queries_sql.BASE_MEASUREMENTS, medium)
    assert_same_rows(result_df.select(expected.column_names), expected)
    assert result_df.where("kept AND base_failed").isEmpty()
    pdf = (
        result_df.where("NOT base_failed")
        .join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id")
        .toPandas()
    )
    assert (pdf.kept == pdf.quality).mean() > 0.99
