"""Queries that run each corpus operator on a data directory and return compact results for comparison.

A data directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding). Texts and token ids are reported as hashes; the operators return the full values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    size,
    transform,
)

from starcast.llm import packing, quality_rules, repeats
from starcast.llm.bpe import BytePairCodec, Vocabulary
from starcast.llm.documents import repartition_if_small, text_bytes
from starcast.llm.language import LanguageModel
from starcast.llm.minhash import MinHashSettings
from starcast.llm.near_duplicates import near_duplicate_groups
from starcast.llm.pii import default_tagger
from starcast.llm.pii_patterns import PATTERN_KINDS
from starcast.llm.quality_classifier import QualityClassifier
from starcast.llm.token_store import TokenStore
from starcast.llm.tokenizing import TOKEN_ID, DocumentEncoder, vocabulary_file
from starcast.llm.vector_search import ImpactIndex, to_fixed_point
from starcast.runtime import scratch_folder, materialize_lookup


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return removal counts and a hash of the remainder per document."""
    spans_df = repeats.find_repeats(_read_documents(spark, data_dir), min_length=400)
    n_bytes = length(text_bytes("text")).cast("long")
    return repeats.remove_spans(spans_df.withColumn("n_bytes", n_bytes)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("remainder")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("remainder", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 85% Jaccard similarity of their five-word shingles and flag the first in each group."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), MinHashSettings(percent=85)
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", is_held_out()
    )
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return model.identify(repartition_if_small(docs.drop("lang"))).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by fixed-point inner product for each vector whose id is divisible by 100."""
    vectors_df = to_fixed_point(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), scale=1024
    )
    return ImpactIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 100 = 0"), k=10
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store and read back each document's offset, token count and checksum."""
    encoder = DocumentEncoder.from_file(
        vocabulary_file("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    store = TokenStore.write(
        _read_documents(spark, data_dir), store_dir or scratch_folder(spark), encoder
    )
    return store.read().select(
        "doc_id", "start", _token_count(), crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return each chunk's checksum and position."""
    docs = _read_documents(spark, data_dir)
    chunks_df = packing.split_into_chunks(
        docs, packing_encoder(tokenizer_dir), capacity=4096
    )
    checksums_df = chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_chunks(
        checksums_df, packing.estimate_group_count(docs), capacity=4096
    )


def rule_verdicts(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Write the quality rule ledger and return each document's main metrics and result under the standard policy."""
    ledger = quality_rules.write_ledger(
        repartition_if_small(_read_documents(spark, data_dir)),
        ledger_dir or scratch_folder(spark),
    )
    return quality_rules.apply_policy(ledger, quality_rules.STANDARD).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality_rules.fails_any(col("failures"), quality_rules.BASE_RULES).alias(
            "base_failed"
        ),
        "kept",
        "failures",
        "policy_version",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and 0/1 prediction at a 0.3 threshold, using a 20% holdout."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", is_held_out())
    labels_df = (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .select("doc_id", "quality")
        .distinct()
    )
    classifier = QualityClassifier.fit(
        docs.filter("NOT held_out").join(materialize_lookup(labels_df), "doc_id")
    )
    return classifier.score(repartition_if_small(docs)).selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.3) AS predicted"
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE; return its token count and hashes of the ids and decoded text."""
    codec = BytePairCodec(
        Vocabulary.from_file(
            vocabulary_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
        )
    )
    hash_cols = sha2("ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return codec.round_trip(
        repartition_if_small(_read_documents(spark, data_dir))
    ).select("doc_id", _token_count(), *hash_cols)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a hash of PII pattern spans, and all spans as comma-separated ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return concat_ws(",", formatted)

    tagged_df = default_tagger().find(
        repartition_if_small(_read_documents(spark, data_dir))
    )
    return tagged_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set. A null id yields null, which also excludes it from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def packing_encoder(tokenizer_dir: str | None = None) -> DocumentEncoder:
    """Load the encoder (tokenizer and end-of-document id) used for sequence packing."""
    return DocumentEncoder.from_file(
        vocabulary_file("word_bpe_49k.json", tokenizer_dir), end_id=1
    )


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", *extra_cols
    )


def _token_count() -> Column:
    return expr(f"length(ids) div {TOKEN_ID.itemsize} AS n_tokens")
