"""Tokenize text with a Hugging Face ``tokenizers`` definition file.

Throughout this package, a text's token ids are one binary value of little-endian unsigned 32-bit integers. Spark
transfers this far more cheaply than an array, and training code can read it with ``np.frombuffer(ids, TOKEN_ID)``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starcast.llm import documents
from starcast.llm.word_cache import Encode, WordCache, split_words

TOKEN_ID = np.dtype("<u4")

# Covers every kind of word boundary that ``split_words`` recognizes.
_PROBE_TEXT = (
    "One of the  words, it's 12 345.\nNext:\n\n  (café) é\n\t 東京 !\nend.Go,on\n"
)


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """A tokenizer that appends ``end_id`` to every document and adds no other special tokens.

    Special token strings in the input are encoded as ordinary text. The tokenizer file is read where this object is
    created, and its contents are serialized with the object to the executors.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self.definition, self.end_id = definition, end_id

    @classmethod
    def from_file(cls, path: str | Path, end_id: int) -> DocumentEncoder:
        """Load a ``tokenizer.json``."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def __reduce__(self) -> tuple:
        return type(self), (self.definition, self.end_id)

    @property
    def largest_id(self) -> int:
        """Inclusive upper bound on the token ids that this encoder returns."""
        return max(self.end_id, *self._tokenizer.get_vocab().values())

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text, with ``end_id`` appended."""
        end_token = np.array([self.end_id], TOKEN_ID).tobytes()
        return [ids + end_token for ids in self._encode(texts)]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _encode(self) -> Encode:
        """Use the word cache if the tokenizer splits at every word boundary, as most do; else encode whole texts."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None or not all(
            token.special
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ):
            return self._encode_whole

        def pre_tokenize(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        per_word_pieces = [
            piece
            for word in split_words([_PROBE_TEXT.encode()])[0].to_pylist()
            for piece in pre_tokenize(word.decode())
        ]
        return (
            WordCache(self._encode_whole).encode
            if per_word_pieces == pre_tokenize(_PROBE_TEXT)
            else self._encode_whole
        )

    def _encode_whole(self, texts: Sequence[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [np.array(encoding.ids, TOKEN_ID).tobytes() for encoding in encodings]


def tokenize(
    docs: DataFrame, encoder: DocumentEncoder, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``ids`` with the full text's token ids and the end id. Null or empty text gets only the end id."""
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    return documents.annotate(
        docs,
        lambda texts: zip(broadcast_encoder.value.encode(texts)),
        "ids binary",
        documents.text_bytes(text_col),
    )
