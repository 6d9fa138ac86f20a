"""Convert raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns and recompute ``n_chars`` when the text changes. Extra columns may have any name and
contain nulls, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from starcast.llm.documents import repartition_if_small
from starcast.llm.language import LanguageModel
from starcast.llm.minhash import MinHashSettings
from starcast.llm.near_duplicates import drop_near_duplicates
from starcast.llm.packing import pack_documents
from starcast.llm.pii import default_tagger
from starcast.llm.queries import is_held_out, packing_encoder
from starcast.llm.repeats import remove_repeats
from starcast.llm.staging import materialize_at
from starcast.runtime import scratch_folder
from starcast.session import cluster_session, local_session
from starcast.sources import files, versions

# Sized for 50 four-letter words, so a duplicate 50-word passage is removed even if its words are short.
MIN_REPEAT_BYTES = 250


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the ``lang`` labels and drop the documents it rejects.

    Text with no letters, including null and empty text, is always rejected. Rows with a null ``lang`` or ID are
    classified but excluded from training, and duplicate rows get the same result. If there are no usable training
    rows, all rows are dropped.
    """
    model = LanguageModel.fit(docs.filter(~is_held_out()))
    classified_df = model.identify(
        repartition_if_small(docs.select("text", struct("*").alias("row")))
    )
    return classified_df.filter("NOT rejected").select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the one with the smallest ID per cluster.

    Identical rows are deduplicated, and null IDs sort last. Null and empty texts never match other documents.
    """
    return drop_near_duplicates(docs, MinHashSettings(percent=80, shingle_words=5))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate passages and drop documents that become empty as a result.

    Every occurrence is removed, including those in duplicate rows. Null, empty and short texts are unchanged.
    """
    return _refresh_char_count(remove_repeats(docs, MIN_REPEAT_BYTES))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No rows are dropped, and null text stays null."""
    return _refresh_char_count(default_tagger().redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most 4,096 tokens.

    Returns ``(doc_id, piece, start, length, ids, sequence_id, offset)``. Each row produces its own pieces, regardless
    of its ID. Null or empty text produces a single piece containing only the end token.
    """
    return pack_documents(docs, packing_encoder(), capacity=4096)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output as Parquet.

    Checkpoints are written to ``work_dir``, or to a new scratch directory by default. A stage is skipped if it has a
    complete checkpoint built from the same input files, so an interrupted run can resume. Use a new directory after
    changing a stage's code.
    """
    work_dir = work_dir or scratch_folder(spark)
    table_path = f"{sf_dir}/documents.parquet"
    source_version = files.fingerprint(spark, table_path)
    for name, stage in STAGES:
        stage_dir = f"{work_dir}/{name}"
        if not versions.is_published(spark, stage_dir, made_from=source_version):
            with versions.publish(
                spark, stage_dir, made_from=source_version
            ) as output_path:
                materialize_at(
                    stage(spark, spark.read.parquet(table_path), sf_dir), output_path
                )
        source_version = table_path = versions.get_current_version(
            spark, stage_dir
        ).path
    return spark.read.parquet(table_path)


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def main() -> None:
    """Run the pipeline from the command line or from ``spark-submit``."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    parser.add_argument(
        "--work-dir",
        help="keeps each stage's result, so that a stopped run can be resumed",
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    options = parser.parse_args()
    spark = local_session(options.local) if options.local else cluster_session()
    if files.exists(spark, options.output):
        parser.error(f"{options.output} exists")
    run(spark, options.data, options.work_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
