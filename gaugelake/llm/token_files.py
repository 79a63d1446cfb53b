"""Read and write a corpus as binary files of token ids, in ascending order of `doc_id`.

A token folder contains `.pfor` files and a Parquet `manifest` that lists each file with its global
token offset. The file format is little-endian: a header (magic bytes, document count), a document
table (id, id validity flag, token count), and all token ids encoded with `pfor`.

Each task attempt writes to unique file names, and Spark commits the manifest rows of only one
attempt. A failed or retried task may therefore leave orphan files, but cannot corrupt the corpus.
The folder must be on a file system accessible to both Spark and `pyarrow.fs`.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from os import PathLike

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugelake.llm import pfor
from gaugelake.llm.arrays import binary_array, change_mask, lengths_to_offsets
from gaugelake.llm.frames import (
    Columns,
    map_batches,
    get_shuffle_partitions,
    limit_batch_bytes,
    store,
)
from gaugelake.llm.tokens import broadcast_encoder
from gaugelake.sources.files import HadoopFileSystem, escape_glob

FILE_TOKENS = 8 * 1024 * 1024

_MAGIC = b"TOKPFOR1"
_HEADER_FORMAT = "<8sQ"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_MANIFEST_SCHEMA = (
    "file string, start long, n_tokens long, n_documents long, n_bytes long"
)
_TOKENS_PER_BATCH = 1024 * 1024


class TokenFile:
    """A parsed token file: its `documents` table, per-document token `offsets`, and token `ids`."""

    def __init__(self, content: bytes | memoryview) -> None:
        magic, n_documents = struct.unpack_from(_HEADER_FORMAT, content)
        if magic != _MAGIC:
            raise ValueError("this is not a token file")
        self.documents = np.frombuffer(
            content, _DOCUMENT_DTYPE, n_documents, struct.calcsize(_HEADER_FORMAT)
        )
        self.offsets = lengths_to_offsets(self.documents["n_tokens"])
        self.ids = pfor.Reader(
            memoryview(content)[
                struct.calcsize(_HEADER_FORMAT) + self.documents.nbytes :
            ]
        )


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | PathLike,
    eos_id: int,
    percentile: float = 90,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, write the files to a new `folder`, and return the manifest.

    A null or empty text is encoded as `eos_id` alone. Every row is written: null `doc_id`s sort last,
    and ties are broken by a hash of the text. A document is never split across files, regardless of
    its length. Other columns are ignored, and empty input gives an empty manifest.
    """
    spark = docs.sparkSession
    hadoop_fs = HadoopFileSystem(spark, folder)
    if hadoop_fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    hadoop_fs.make_folder(folder)
    folder = hadoop_fs.qualified(folder)
    get_encoder = broadcast_encoder(spark, tokenizer_file)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        token_offset = 0
        encoded_batches = (
            (batch["doc_id"], *get_encoder().encode(batch["text"], eos_id))
            for batch in limit_batch_bytes(batches)
        )
        for file_index, (documents, ids) in enumerate(
            _group_batches_into_files(encoded_batches, file_tokens)
        ):
            file_name = f"tokens-{partition_id:06d}-{file_index:05d}-{attempt_id}.pfor"
            filesystem, path = _resolve_filesystem(f"{folder}/{file_name}")
            with filesystem.open_output_stream(path) as file:
                file.write(
                    struct.pack(_HEADER_FORMAT, _MAGIC, len(documents))
                    + documents.tobytes()
                )
                file.write(pfor.encode(ids, percentile))
                file_stats = {
                    "n_tokens": [len(ids)],
                    "n_documents": [len(documents)],
                    "n_bytes": [file.tell()],
                }
            yield {
                "part": [partition_id],
                "file": [file_name],
                "start": [token_offset],
                **file_stats,
            }
            token_offset += len(ids)

    # Including the input partition id in the sort key spreads even identical rows across range partitions.
    sort_keys = [F.col("doc_id").asc_nulls_last(), "text_hash", "origin"]
    sorted_docs = (
        docs.select(
            F.col("doc_id").cast("long"),
            "text",
            F.xxhash64("text").alias("text_hash"),
            F.spark_partition_id().alias("origin"),
        )
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    written_files = store(
        map_batches(
            sorted_docs.select("doc_id", "text"),
            write_partition,
            f"part int, {_MANIFEST_SCHEMA}",
        )
    )
    preceding_partitions = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_offsets = written_files.groupBy("part").agg(
        F.sum(F.sum("n_tokens")).over(preceding_partitions).alias("shift")
    )
    manifest = written_files.join(partition_offsets, "part").withColumn(
        "start", F.col("start") + F.zeroifnull("shift")
    )
    manifest.drop("part", "shift").write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder's manifest: `file`, `start`, `n_tokens`, `n_documents` and `n_bytes`."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        escape_glob(f"{folder}/manifest")
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as one row per document: `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's global token offset. `ids` holds little-endian unsigned 32-bit integers.
    """
    folder = HadoopFileSystem(spark, folder).qualified(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            filesystem, path = _resolve_filesystem(f"{folder}/{entry['file']}")
            with filesystem.open_input_file(path) as file:
                yield from _iter_document_batches(
                    TokenFile(file.read()), entry["start"]
                )

    manifest = read_manifest(spark, folder).repartition(
        get_shuffle_partitions(spark), "file"
    )
    return map_batches(
        manifest, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _group_batches_into_files(
    encoded_batches: Iterable[tuple], file_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buffer encoded batches and yield the document table and token ids for each output file."""
    tables = []
    id_chunks = []
    remaining_tokens = file_tokens
    for doc_ids, ids, offsets in encoded_batches:
        table = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        table["doc_id"], table["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
        table["n_tokens"] = np.diff(offsets)
        start = 0
        while start < len(table):
            end = min(
                len(table), np.searchsorted(offsets, offsets[start] + remaining_tokens)
            )
            tables.append(table[start:end])
            id_chunks.append(ids[offsets[start] : offsets[end]])
            start = end
            remaining_tokens = remaining_tokens - len(id_chunks[-1])
            if remaining_tokens <= 0:
                yield np.concatenate(tables), np.concatenate(id_chunks)
                tables = []
                id_chunks = []
                remaining_tokens = file_tokens
    if tables:
        yield np.concatenate(tables), np.concatenate(id_chunks)


def _iter_document_batches(file: TokenFile, token_offset: int) -> Iterator[Columns]:
    batch_starts = np.flatnonzero(
        change_mask(file.offsets[:-1] // _TOKENS_PER_BATCH)
    ).tolist()
    for start, end in zip(batch_starts, [*batch_starts[1:], len(file.documents)]):
        documents = file.documents[start:end]
        offsets = file.offsets[start : end + 1]
        ids = file.ids.read(offsets[0], offsets[-1])
        yield {
            "doc_id": pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            "start": token_offset + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": binary_array(
                ids.view(np.uint8), (offsets - offsets[0]) * ids.itemsize
            ),
        }


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a pyarrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
