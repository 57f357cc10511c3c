"""Read and write binary token files for training, with Elias-Fano encoded document boundaries.

A corpus is a folder of `.tokens` files and a Parquet table `manifest` that lists them in order.
Each file has the following little-endian layout:

    ids         concatenated token ids, starting at byte 0 so they can be memory-mapped
    boundaries  each document's start offset, plus the final end offset (`kernels.elias_fano`)
    doc_ids     a compressed single-column Arrow stream
    footer      the sizes of those three sections, the bytes per id, and the magic bytes PLTOKEN1

Each task attempt uses unique file names, and Spark commits the manifest last. Files from failed or
discarded speculative attempts are never listed, and a corpus without a manifest is incomplete.
"""

import itertools
import logging
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerlake.llm.batches import iter_chunks, map_batches
from peerlake.llm.columns import encode_utf8
from peerlake.llm.kernels.arrays import sizes_to_offsets, list_array
from peerlake.llm.kernels.elias_fano import EliasFano
from peerlake.llm.tokenizing import Encoder
from peerlake.sources.files import Location

logger = logging.getLogger(__name__)

TOKENS_PER_FILE = 1 << 27
DOCUMENTS_PER_FILE = 1 << 20
_TOKENS_PER_READ = 1 << 20
_FOOTER = struct.Struct("<QQQB8s")
_MAGIC = b"PLTOKEN1"

# Converts token ids and document offsets into output columns.
_TokenFormatter = Callable[[np.ndarray, np.ndarray], dict]


class TokenFile:
    """Random-access reader for an open token file. Only document boundaries are held in memory."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER.size, max(file.size() - _FOOTER.size, 0))
        if not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        id_bytes, boundary_bytes, doc_id_bytes, bytes_per_id, _ = _FOOTER.unpack(footer)
        self.boundaries = EliasFano.from_bytes(file.read_at(boundary_bytes, id_bytes))
        self._file = file
        self._id_type = np.dtype(f"<u{bytes_per_id}")
        self._doc_id_part = (doc_id_bytes, id_bytes + boundary_bytes)

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return a document's token ids, including the end-of-document token."""
        return self.ids(self.boundaries[index], self.boundaries[index + 1])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions [start, end)."""
        bytes_per_id = self._id_type.itemsize
        data = self._file.read_at((end - start) * bytes_per_id, start * bytes_per_id)
        return np.frombuffer(data, self._id_type)

    def doc_ids(self) -> pa.Array:
        """Read the doc_id of each document."""
        return pa.ipc.open_stream(
            self._file.read_at(*self._doc_id_part)
        ).read_next_batch()[0]


def write_tokens(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    tokens_per_file: int = TOKENS_PER_FILE,
    keep_order: bool = False,
) -> None:
    """Tokenize `documents` (doc_id, text) and write a new corpus, sorted by ascending doc_id.

    Null text is treated as empty and produces only the end-of-document token. Rows with duplicate
    doc_ids are all written, ordered by text hash; null doc_ids sort last. Empty input produces an
    empty manifest. Other columns are ignored. File size limits are checked after each chunk of
    texts, so a file may exceed them.

    With `keep_order`, each partition is written in its existing order, without repartitioning.
    Use it for a dataset mix, where sorting would undo the randomized order.

    The folder must be accessible through pyarrow from every executor.
    """
    spark = documents.sparkSession
    target = Location(spark, folder)
    if (target / "manifest").exists():
        raise FileExistsError(f"{folder} already holds a corpus")
    target.make_folder()
    texts_df = documents.select(
        F.col("doc_id").cast("long"), encode_utf8().alias("text")
    )
    if not keep_order:
        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
        texts_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    manifest_df = map_batches(
        texts_df,
        partial(_write_files, target.qualified(), broadcast_encoder, tokens_per_file),
        "file string, n_documents long, n_tokens long",
    )
    # An unpartitioned window is safe here: there is only one small row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    manifest_df.withColumn("start", start_offset).write.parquet(
        (target / "manifest").uri
    )
    logger.info("wrote token files to %s", target)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus as one row per document: doc_id, `start` (global token offset) and `ids`."""
    return _read_corpus(spark, folder, _to_token_lists, "ids array<int>")


def checksum_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_tokens`, with `n_tokens` and `ids_crc32` (of 32-bit ids) in place of the ids."""
    return _read_corpus(spark, folder, _to_checksums, "n_tokens long, ids_crc32 long")


def _read_corpus(
    spark: SparkSession, folder: str, present: _TokenFormatter, token_schema: str
) -> DataFrame:
    source = Location(spark, folder)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    manifest_df = spark.read.parquet((source / "manifest").uri).repartitionByRange(
        n_partitions, "file"
    )
    read_partition = partial(_read_files, source.qualified(), present)
    return map_batches(
        manifest_df, read_partition, f"doc_id long, start long, {token_schema}"
    )


def _to_token_lists(ids: np.ndarray, bounds: np.ndarray) -> dict:
    return {"ids": list_array(bounds, ids.astype(np.int32))}


def _to_checksums(ids: np.ndarray, bounds: np.ndarray) -> dict:
    documents = np.split(ids.astype("<u4"), bounds[1:-1])
    return {
        "n_tokens": np.diff(bounds),
        "ids_crc32": [zlib.crc32(doc) for doc in documents],
    }


def _get_filesystem(folder: str) -> fs.FileSystem:
    if urlsplit(folder).scheme == "file":
        return fs.SubTreeFileSystem(folder.removeprefix("file:"), fs.LocalFileSystem())
    filesystem, path = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return fs.SubTreeFileSystem(path, filesystem)


def _write_files(
    folder: str,
    encoder: Broadcast,
    tokens_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[rows] for batch in batches for rows in iter_chunks(batch["text"], 2 << 20)
    )
    for file_index, first_chunk in enumerate(chunks):
        name = f"{TaskContext.get().partitionId():08}-{file_index:06}-{uuid.uuid4().hex[:12]}.tokens"
        doc_ids = []
        token_counts = []
        n_documents = 0
        n_tokens = 0
        with _get_filesystem(folder).open_output_stream(name) as file:
            for chunk in itertools.chain([first_chunk], chunks):
                ids, doc_lengths = encoder.value.encode(chunk["text"])
                file.write(ids.tobytes())
                # Copy the doc_ids, because a slice would keep the whole text batch in memory.
                doc_ids.append(pa.concat_arrays([chunk["doc_id"]]))
                token_counts.append(doc_lengths)
                n_documents, n_tokens = n_documents + len(doc_lengths), n_tokens + len(
                    ids
                )
                if n_tokens >= tokens_per_file or n_documents >= DOCUMENTS_PER_FILE:
                    break
            file.write(
                _serialize_index(
                    pa.concat_arrays(doc_ids),
                    np.concatenate(token_counts),
                    ids.itemsize,
                )
            )
        entry = {"file": name, "n_documents": n_documents, "n_tokens": n_tokens}
        yield pa.RecordBatch.from_pylist([entry])


def _serialize_index(
    doc_ids: pa.Array, token_counts: np.ndarray, bytes_per_id: int
) -> bytes:
    """Serialize the sections that follow the token ids: boundaries, doc_ids and footer."""
    boundaries = EliasFano.encode(sizes_to_offsets(token_counts)).to_bytes()
    doc_id_batch = pa.record_batch({"doc_id": doc_ids})
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, doc_id_batch.schema, options=options) as stream:
        stream.write_batch(doc_id_batch)
    doc_id_data = sink.getvalue().to_pybytes()
    footer = _FOOTER.pack(
        int(token_counts.sum()) * bytes_per_id,
        len(boundaries),
        len(doc_id_data),
        bytes_per_id,
        _MAGIC,
    )
    return boundaries + doc_id_data + footer


def _read_files(
    folder: str, present: _TokenFormatter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with _get_filesystem(folder).open_input_file(entry["file"]) as input_file:
            token_file = TokenFile(input_file)
            doc_ids, offsets = token_file.doc_ids(), np.fromiter(
                token_file.boundaries, np.int64
            )
            batch_starts = np.flatnonzero(
                np.diff(offsets[:-1] // _TOKENS_PER_READ, prepend=-1)
            )
            for start, stop in itertools.pairwise(
                [*batch_starts.tolist(), len(token_file)]
            ):
                bounds = offsets[start : stop + 1]
                doc_columns = {
                    "doc_id": doc_ids[start:stop],
                    "start": entry["start"] + bounds[:-1],
                }
                token_columns = present(
                    token_file.ids(bounds[0], bounds[-1]), bounds - bounds[0]
                )
                yield pa.record_batch(doc_columns | token_columns)
