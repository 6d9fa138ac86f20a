"""Heuristic quality rules, implemented entirely as Spark SQL expressions, with results stored in a ledger table.

Texts are scanned once to compute metrics and a bitmask of failed rules. A policy is a versioned predicate on that
bitmask, so evaluating another policy or running a rule ablation reads only the small ledger. The rules follow
Rae et al. (2021) and use no word lists, so they apply to any language with space-delimited words.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from enum import IntFlag
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    bit_count,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from starcast.llm.documents import quoted_column, columns_except

WORD = r"[^\x20\x09-\x0D]+"


class Rule(IntFlag):
    """Bit flags for the ``failures`` column. Stored ledgers depend on these values, so new rules must use new bits."""

    FEW_WORDS = 1 << 0
    REPEATED_PHRASES = 1 << 1
    MANY_WORDS = 1 << 2
    ODD_WORD_LENGTH = 1 << 3
    MANY_SYMBOLS = 1 << 4
    REPEATED_LINES = 1 << 5
    FEW_LETTERS = 1 << 6
    SHOUTING = 1 << 7
    BULLET_LIST = 1 << 8
    CUT_OFF_LINES = 1 << 9


FAILURE_CONDITIONS = {
    Rule.FEW_WORDS: "n_words < 50",
    Rule.REPEATED_PHRASES: "100 * n_repeat_words > 50 * n_words",
    Rule.MANY_WORDS: "n_words > 100000",
    Rule.ODD_WORD_LENGTH: "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    Rule.MANY_SYMBOLS: "100 * n_symbols > 10 * n_words",
    Rule.REPEATED_LINES: "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 20 * line_chars",
    Rule.FEW_LETTERS: "100 * n_letters < 60 * word_chars",
    Rule.SHOUTING: "100 * n_capitals > 50 * n_letters",
    Rule.BULLET_LIST: "100 * n_bullet_lines > 90 * n_lines",
    Rule.CUT_OFF_LINES: "100 * n_ellipsis_lines > 30 * n_lines",
}

BASE_RULES = Rule.FEW_WORDS | Rule.REPEATED_PHRASES


@dataclass(frozen=True)
class Policy:
    """Filter policy that keeps documents failing no ``fatal`` rule and at most ``tolerated`` of the ``minor`` rules."""

    version: int
    fatal: Rule
    minor: Rule = Rule(0)
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return whether the ``failures`` bitmask passes this policy."""
        n_minor = bit_count(failures.bitwiseAND(int(self.minor)))
        return ~fails_any(failures, self.fatal) & (n_minor <= self.tolerated)


_NON_PROSE_RULES = (
    Rule.ODD_WORD_LENGTH | Rule.MANY_SYMBOLS | Rule.FEW_LETTERS | Rule.SHOUTING
)
_LAYOUT_RULES = (
    Rule.MANY_WORDS | Rule.REPEATED_LINES | Rule.BULLET_LIST | Rule.CUT_OFF_LINES
)

# Published policy versions are immutable, so a corpus can be rebuilt from its ledger.
MINIMAL = Policy(1, fatal=BASE_RULES)
STANDARD = Policy(
    2, fatal=BASE_RULES | _NON_PROSE_RULES, minor=_LAYOUT_RULES, tolerated=1
)
STRICT = Policy(3, fatal=BASE_RULES | _NON_PROSE_RULES | _LAYOUT_RULES)


def fails_any(failures: Column, rules: Rule) -> Column:
    """Return whether any of ``rules`` is set in the ``failures`` bitmask."""
    return failures.bitwiseAND(int(rules)) != 0


def build_ledger(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per input row with its id, full-text metrics and ``failures`` bitmask.

    Null text is treated as empty: all metrics are zero and only ``FEW_WORDS`` fails. Null and duplicate ids are passed
    through, and other columns are dropped. Requires no shuffle and takes O(n log n) time for a text of n words.
    """
    metrics_df = docs.select(
        quoted_column(id_col),
        inline(array(_compute_metrics(coalesce(quoted_column(text_col), lit(""))))),
    )
    bits = (
        when(expr(condition), int(rule)).otherwise(0).cast("long")
        for rule, condition in FAILURE_CONDITIONS.items()
    )
    return metrics_df.withColumn("failures", reduce(operator.add, bits))


def write_ledger(
    docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write the ledger for ``docs`` to a new Parquet table and return it."""
    build_ledger(docs, id_col, text_col).write.parquet(path)
    return read_ledger(docs.sparkSession, path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger from Parquet."""
    return spark.read.parquet(path)


def apply_policy(ledger_df: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add or replace the ``kept`` flag and the ``policy_version`` that produced it."""
    policy_cols = policy.keeps(col("failures")).alias("kept"), lit(
        policy.version
    ).alias("policy_version")
    return ledger_df.select(
        *columns_except(ledger_df, ["kept", "policy_version"]), *policy_cols
    )


def ablate(ledger_df: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return an ablation report with one row of document counts per ``rule``, even for an empty ledger.

    ``n_failed`` counts documents that fail the rule, and ``n_failed_alone`` those that fail only that rule.
    ``n_regained`` counts rejected documents that would be kept if the rule were ignored, and ``n_lost_if_fatal`` kept
    documents that would be rejected if it were fatal. The ledger is pre-aggregated to one count per bitmask.
    """
    failures = col("failures")

    def count_docs_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    def compute_rule_stats(rule: Rule) -> Column:
        is_failed = fails_any(failures, rule)
        is_kept = policy.keeps(failures)
        return struct(
            lit(rule.name.lower()).alias("rule"),
            count_docs_where(is_failed).alias("n_failed"),
            count_docs_where(failures == int(rule)).alias("n_failed_alone"),
            count_docs_where(
                ~is_kept & policy.keeps(failures.bitwiseAND(~int(rule)))
            ).alias("n_regained"),
            count_docs_where(is_kept & is_failed).alias("n_lost_if_fatal"),
        )

    report_df = (
        ledger_df.groupBy("failures")
        .count()
        .agg(array(*map(compute_rule_stats, Rule)).alias("rules"))
    )
    return report_df.select(
        inline("rules"), lit(policy.version).alias("policy_version")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; the optimiser might otherwise recompute it per array element."""
    return transform(array(value), lambda x: func(x))[0]


def _compute_metrics(text: Column) -> Column:
    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def total_length(strings: Column) -> Column:
        return length(concat_ws("", strings))

    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = rtrim(replace(line, lit("\r")))
        return trimmed.endswith("...") | trimmed.endswith("…")

    def build_metrics_struct(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        non_letters = regexp_replace(concat_ws("", words), r"\p{IsAlphabetic}+", "")
        metrics = {
            "n_words": size(words),
            "word_chars": total_length(words),
            "n_symbols": count_chars(r"#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(words),
            "n_letters": total_length(words) - length(non_letters),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_lines": size(lines),
            "line_chars": total_length(lines),
            "dup_line_chars": total_length(lines) - total_length(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    all_words = regexp_extract_all(text, lit(WORD), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return _evaluate_once(
        struct(all_words.alias("words"), non_blank_lines.alias("lines")),
        build_metrics_struct,
    )


def _words_in_repeated_windows(words: Column, n: int = 3) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Sorting the n-grams makes duplicates adjacent, and sorting their start positions then reveals overlaps. Integers
    sort much faster than strings, so each n-gram is first packed into a long (32-bit hash in the high bits, start in
    the low bits). Only n-grams that share a hash are built as strings and compared.
    """

    def pack_key(_: Column, start: Column) -> Column:
        return (
            shiftleft(
                F.hash(*(get(words, start + offset) for offset in range(n))).cast(
                    "long"
                ),
                32,
            )
            + start
        )

    def find_candidates(keys: Column) -> Column:
        def match_hashes(left: Column, right: Column) -> Column:
            return when(shiftright(left.bitwiseXOR(right), 32) == 0, array(left, right))

        matches = array_distinct(
            flatten(
                array_compact(
                    zip_with(keys, F.slice(keys, 2, size(keys)), match_hashes)
                )
            )
        )
        starts = transform(
            matches, lambda key: key.bitwiseAND((1 << 32) - 1).cast("int")
        )
        return F.filter(starts, lambda start: start + n <= size(words))

    def build_ngram(start: Column) -> Column:
        text = concat_ws(" ", *(words[start + offset] for offset in range(n)))
        return struct(text.alias("text"), start.alias("at"))

    def find_duplicates(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["text"] == get(ngrams, i - 1)["text"]) | (
                ngram["text"] == get(ngrams, i + 1)["text"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(n))
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    candidates = sort_array(
        transform(
            _evaluate_once(sort_array(transform(words, pack_key)), find_candidates),
            build_ngram,
        )
    )
    return when(
        size(words) > n,
        _evaluate_once(
            _evaluate_once(candidates, find_duplicates), count_covered_words
        ),
    ).otherwise(0)
