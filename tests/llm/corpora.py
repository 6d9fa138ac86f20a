"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starcast.llm.tokenizing import TOKEN_ID
from starcast.runtime import literal_table

SYLLABLES = {
    "aa": "th er on an re he in ed",
    "bb": "ción ez do ña ue ll os ja",
    "cc": "sch ein keit pf ü ß tz ung",
}

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "key row id spans ids score kept rejected lang_pred bucket node length offset start piece label good failures "
    "n_words new_text remainder decoded vector input_0 a.b back`tick"
).split()


def prose(n_words: int, seed: int, language: str = "aa") -> str:
    """Generate ``n_words`` random words grouped into sentences."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "12 345 !?",
    "\x00\x1c\x85\xa0\u2003\ufeff it's  \U0001f31f e\u0301 İ ΟΔΟΣ 東京 <|endoftext|>\r\n\n",
    "é" * 700,
    "ab " * 500,
    prose(120, seed=1),
    prose(120, seed=1),
    prose(30_000, seed=2),
]

# The edge-case texts, plus a duplicate row, an id with two different texts, and rows with a null id.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, prose(90, seed=3))] * 2,
    (51, prose(90, seed=4)),
    (51, prose(90, seed=5)),
    (None, prose(90, seed=6)),
    (None, prose(120, seed=1)),
]


def make_docs_df(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows and add all ``CONFLICTING_COLUMNS``."""
    docs = literal_table(spark, rows, "doc_id long, text string")
    return docs.select("*", *(lit(7).alias(name) for name in CONFLICTING_COLUMNS))


def read_texts(folder: str) -> dict[int, str]:
    """Read a data folder's document texts, keyed by ``doc_id`` in ascending order."""
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    """Unpack binary token ids into a list."""
    return np.frombuffer(packed_ids, TOKEN_ID).tolist()
