"""Store a tokenized corpus in compressed binary files with random access to individual documents.

Short documents compress poorly on their own, so all share a Zstandard dictionary trained on sampled token id arrays.

===================  =====================================================================================
``frames/*.zst``     One Zstandard frame of little-endian token ids per document, sorted by document id.
``dictionary.bin``   The shared dictionary; ``zstd -d -D dictionary.bin`` decompresses a whole frame file.
``index/``           Parquet: each document's file, byte offset and size, and token offset and count.
``files/``           Parquet: each file's name and global token offset.
``manifest.json``    The token id dtype and the SHA-256 of the dictionary and the tokenizer. Written last.
===================  =====================================================================================

Executors write the frames through ``pyarrow.fs``. Each task attempt uses a unique file name, and only files listed in
the index, which Spark commits, are read. A lost executor therefore leaves at most an orphaned file.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from starcast.llm import documents
from starcast.llm.sampling import SampleLimits, sample_texts
from starcast.llm.staging import SHUFFLE_CLEANUP_CONF
from starcast.llm.tokenizing import TOKEN_ID, DocumentEncoder
from starcast.runtime import session_settings
from starcast.sources import files

# Reads of nearby frames are coalesced into one range read of about this size.
READ_BYTES = 1 << 20


@dataclass(frozen=True)
class CompressionSettings:
    """Zstandard dictionary size, training sample limits and compression level."""

    dictionary_bytes: int = 112 << 10
    sample: SampleLimits = SampleLimits(rows=4000, bytes=4 << 20)
    level: int = 3


@dataclass(frozen=True)
class TokenStore:
    """Reader and writer for a directory in the format described in the module docstring."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        encoder: DocumentEncoder,
        compression: CompressionSettings = CompressionSettings(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> TokenStore:
        """Tokenize each document in full and write it to a new directory, with one file per document id range.

        Null text is treated as empty. Every row is stored: null ids sort first, and rows with the same id are ordered
        by a hash of their text. Other columns are dropped. Empty input produces an empty store.
        """
        spark = docs.sparkSession
        if files.exists(spark, path):
            raise FileExistsError(path)
        texts = docs.select(
            documents.quoted_column(id_col).alias("doc_id"),
            documents.text_bytes(text_col).alias("text"),
        )
        id_type = "<u2" if encoder.largest_id < 1 << 16 else "<u4"
        dictionary = _train_dictionary(texts, encoder, id_type, compression)
        files.write_bytes(spark, f"{path}/dictionary.bin", dictionary)

        sort_keys = "doc_id", xxhash64("text")
        write_partition = partial(
            _write_frames,
            folder=files.full_uri(spark, f"{path}/frames"),
            encoder=spark.sparkContext.broadcast(encoder),
            codec=_Codec(dictionary, id_type, compression.level),
        )
        schema = documents.schema_with_leading_column(
            texts,
            "doc_id",
            "file string, offset long, size long, before long, n_tokens long",
        )
        with session_settings(spark, SHUFFLE_CLEANUP_CONF):
            sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
                *sort_keys
            )
            documents.map_batches(sorted_texts, write_partition, schema).write.parquet(
                f"{path}/index"
            )

        # The unpartitioned window is safe: it has one row per file, so at most one per task.
        totals = (
            spark.read.parquet(f"{path}/index")
            .groupBy("file")
            .agg(F.sum("n_tokens").alias("total"))
        )
        file_start = F.sum("total").over(Window.orderBy("file")) - col("total")
        totals.select("file", file_start.alias("file_start")).write.parquet(
            f"{path}/files"
        )
        manifest = {
            "id_type": id_type,
            "end_id": encoder.end_id,
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "tokenizer_sha256": hashlib.sha256(encoder.definition.encode()).hexdigest(),
        }
        files.write_json(spark, f"{path}/manifest.json", manifest)
        return cls(spark, path)

    def index(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, file, offset, size)``, where ``start`` is the global token offset."""
        frame_index, file_starts = (
            self.spark.read.parquet(f"{self.path}/{table}")
            for table in ("index", "files")
        )
        entries = frame_index.join(file_starts, "file")
        return entries.selectExpr(
            "doc_id",
            "file_start + before AS start",
            "n_tokens",
            "file",
            "offset",
            "size",
        )

    def read(self, where: Column | str = "true") -> DataFrame:
        """Return ``(doc_id, start, ids)`` for index entries matching ``where``, decompressing only their frames.

        Raises ``ValueError`` if the dictionary's checksum does not match the manifest.
        """
        manifest = files.read_json(self.spark, f"{self.path}/manifest.json")
        dictionary = files.read_bytes(self.spark, f"{self.path}/dictionary.bin")
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"The dictionary in {self.path} does not match its manifest."
            )
        folder = files.full_uri(self.spark, f"{self.path}/frames")
        codec = _Codec(dictionary, manifest["id_type"])
        entries = (
            self.index()
            .filter(where)
            .select("file", "offset", "size", "doc_id", "start")
        )
        # Index rows are tiny relative to the work they trigger, so Spark must not coalesce these partitions.
        n_tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        sorted_entries = entries.repartitionByRange(
            n_tasks, "file", "offset"
        ).sortWithinPartitions("file", "offset")
        schema = documents.schema_with_leading_column(
            entries, "doc_id", "start long, ids binary"
        )
        return documents.map_batches(
            sorted_entries, partial(_read_frames, folder=folder, codec=codec), schema
        )


@dataclass(frozen=True)
class _Codec:
    dictionary: bytes
    id_type: str
    level: int = 3

    def pack(self, encoded: list[bytes]) -> list[bytes]:
        zstd_dict = zstandard.ZstdCompressionDict(self.dictionary)
        compressor = zstandard.ZstdCompressor(
            self.level, zstd_dict, write_checksum=True, write_dict_id=False
        )
        return [
            compressor.compress(_cast_ids(ids, TOKEN_ID, self.id_type))
            for ids in encoded
        ]

    def unpack(self, frames: list[bytes]) -> list[bytes]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        return [
            _cast_ids(decompressor.decompress(frame), self.id_type, TOKEN_ID)
            for frame in frames
        ]


def _cast_ids(
    ids: bytes, from_dtype: np.dtype | str, to_dtype: np.dtype | str
) -> bytes:
    return np.frombuffer(ids, from_dtype).astype(to_dtype).tobytes()


def _train_dictionary(
    texts: DataFrame,
    encoder: DocumentEncoder,
    id_type: str,
    compression: CompressionSettings,
) -> bytes:
    sample = [
        text for (text,) in sample_texts(texts.select("text"), compression.sample)
    ]
    arrays = [
        _cast_ids(ids, TOKEN_ID, id_type)
        for batch in batched(sample, 100)
        for ids in encoder.encode(batch)
    ]
    try:
        dictionary = zstandard.train_dictionary(
            compression.dictionary_bytes, arrays, k=200, d=6, level=compression.level
        )
    except zstandard.ZstdError:
        # Too few documents to train on. Fall back to a raw content dictionary, which Zstandard also accepts.
        return b"".join(arrays)[: compression.dictionary_bytes]
    return dictionary.as_bytes()


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _write_frames(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Broadcast[DocumentEncoder],
    codec: _Codec,
) -> Iterator[documents.Rows]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, dir_path = _resolve_file_system(folder)
    fs.create_dir(dir_path)
    file_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.zst"
    byte_offset = 0
    token_offset = 0
    with fs.open_output_stream(f"{dir_path}/{file_name}", compression=None) as stream:
        for batch in chain([first_batch], batches):
            for row_slice in documents.slices(
                pc.binary_length(batch["text"]).to_numpy(), documents.SLICE_BYTES
            ):
                encoded = encoder.value.encode(batch["text"][row_slice].to_pylist())
                frames, entries = codec.pack(encoded), []
                stream.write(b"".join(frames))
                for doc_id, ids, frame in zip(
                    batch["doc_id"][row_slice].to_pylist(), encoded, frames
                ):
                    n_tokens = len(ids) // TOKEN_ID.itemsize
                    entries.append(
                        (
                            doc_id,
                            file_name,
                            byte_offset,
                            len(frame),
                            token_offset,
                            n_tokens,
                        )
                    )
                    byte_offset, token_offset = (
                        byte_offset + len(frame),
                        token_offset + n_tokens,
                    )
                yield entries


def _read_frames(
    batches: Iterator[pa.RecordBatch], folder: str, codec: _Codec
) -> Iterator[documents.Rows]:
    fs, dir_path = _resolve_file_system(folder)
    for file_name, entries in groupby(
        chain.from_iterable(map(documents.tuples, batches)), itemgetter(0)
    ):
        with fs.open_input_file(f"{dir_path}/{file_name}") as stream:
            for _, block_entries in groupby(
                entries, lambda entry: entry[1] // READ_BYTES
            ):
                _, offsets, sizes, doc_ids, starts = zip(*block_entries)
                block = stream.read_at(offsets[-1] + sizes[-1] - offsets[0], offsets[0])
                frames = [
                    block[pos : pos + size]
                    for pos, size in zip(np.subtract(offsets, offsets[0]), sizes)
                ]
                yield zip(doc_ids, starts, codec.unpack(frames))
