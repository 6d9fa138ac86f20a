"""Tests for the corpus jobs CLI."""

from __future__ import annotations

import pytest

from starcast.llm import cli
from starcast.llm.token_store import TokenStore
from tests.llm import brute_force
from tests.llm.corpora import unpack_token_ids, read_texts


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(job.__name__ in help_text for job in cli.JOBS)


def test_job_writes_output_and_persists_token_store(spark, small, tmp_path):
    cli.main(
        [
            "stored_tokens",
            small,
            f"{tmp_path}/report",
            "--store-dir",
            f"{tmp_path}/tokens",
        ]
    )
    texts = read_texts(small)
    assert sorted(
        row.doc_id for row in spark.read.parquet(f"{tmp_path}/report").collect()
    ) == list(texts)
    (row,) = (
        TokenStore(spark, f"{tmp_path}/tokens").read(f"doc_id = {max(texts)}").collect()
    )
    assert unpack_token_ids(row.ids) == [
        *brute_force.reference_token_ids("byte_bpe_50k.json", texts[row.doc_id]),
        2,
    ]


def test_rejects_existing_output_path_before_reading_input(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["languages", f"{tmp_path}/missing", str(tmp_path)])
    assert "exists" in capsys.readouterr().err
