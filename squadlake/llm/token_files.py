"""Store token ids as Arrow stream files of fixed-length sequences that a trainer can memory-map.

A folder contains ``part-<n>.arrows`` files in ascending ``doc_id`` order, and a Parquet
``manifest`` that lists them and is written last. Within a file, documents are packed contiguously
and split into sequences. Each row of a record batch is one sequence:

- ``input_ids``, a fixed-size list of 16-bit ids, or 32-bit ids for a larger vocabulary;
- ``attention_mask``, a fixed-size list of booleans, false only for padding at the end of a file;
- ``doc_ids`` and ``doc_stops``, the documents that end in the sequence and their end offsets.

Files are uncompressed, so sequences can be read as zero-copy views.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from squadlake.filesystem import StoragePath
from squadlake.llm.arrays import to_list_array, flatten_list_array, slice_by_weight
from squadlake.llm.corpus import text_as_utf8
from squadlake.llm.ordering import KeyRanges
from squadlake.llm.tokenizing import make_text_encoder
from squadlake.llm.workers import SLICE_BYTES, ship_package_to_executors


@dataclass(frozen=True)
class TokenFormat:
    """Tokenization and sequence packing settings.

    ``tokenizer_json`` is a serialized ``tokenizers`` tokenizer, and ``end_id`` is appended to each
    document. Set ``by_word`` only if the tokenizer discards whitespace and no token spans it. Each
    distinct word is then encoded once per task, which is several times faster.
    """

    tokenizer_json: str
    end_id: int
    by_word: bool = False
    sequence_length: int = 2048
    sequences_per_batch: int = 256


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path, mapping ``s3a://`` to ``s3://``."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class _SequencePacker:
    """Buffers documents' token ids and emits them as batches of fixed-length sequences."""

    def __init__(self, token_format: TokenFormat, dtype: type) -> None:
        self._form = token_format
        self._ids = np.empty(0, dtype)
        self._stops = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self.totals = {"n_documents": 0, "n_tokens": 0, "n_sequences": 0}
        self.schema = self._take(0).schema

    def _take(self, num_tokens: int) -> pa.RecordBatch:
        seq_len = self._form.sequence_length
        num_rows = -(-num_tokens // seq_len)
        num_docs = int(self._stops.searchsorted(num_tokens, "right"))
        ids = np.pad(self._ids[:num_tokens], (0, num_rows * seq_len - num_tokens))
        end_rows, end_positions = np.divmod(self._stops[:num_docs] - 1, seq_len)
        docs_per_row = np.bincount(end_rows, minlength=num_rows)
        mask = np.arange(len(ids)) < num_tokens
        batch = {
            "input_ids": pa.FixedSizeListArray.from_arrays(ids, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, seq_len),
            "doc_ids": to_list_array(self._doc_ids[:num_docs], docs_per_row),
            "doc_stops": to_list_array(
                (end_positions + 1).astype(np.int32), docs_per_row
            ),
        }
        self._ids, self._stops = (
            self._ids[num_tokens:],
            self._stops[num_docs:] - num_tokens,
        )
        self._doc_ids = self._doc_ids[num_docs:]
        for name, increment in zip(self.totals, (num_docs, num_tokens, num_rows)):
            self.totals[name] += increment
        return pa.record_batch(batch)

    def add(self, doc_ids: pa.Array, encoded: pa.ListArray) -> Iterator[pa.RecordBatch]:
        """Append documents to the buffer and yield any full batches."""
        ids, lengths = flatten_list_array(encoded)
        self._stops = np.append(self._stops, len(self._ids) + np.cumsum(lengths + 1))
        self._ids = np.append(
            self._ids, np.insert(ids, np.cumsum(lengths), self._form.end_id)
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        tokens_per_batch = self._form.sequence_length * self._form.sequences_per_batch
        while len(self._ids) >= tokens_per_batch:
            yield self._take(tokens_per_batch)

    def rest(self) -> Iterator[pa.RecordBatch]:
        """Flush any remaining token ids as a final padded batch."""
        if len(self._ids):
            yield self._take(len(self._ids))


def _write_file(
    batches: Iterator[pa.RecordBatch], folder_uri: str, token_format: TokenFormat
) -> Iterator[pa.RecordBatch]:
    """Write one range of documents to a file and yield its manifest row.

    The file is written to a temporary path and renamed once complete. Retries are idempotent.
    """
    if (first_batch := next(batches, None)) is None:
        return
    tokenizer = Tokenizer.from_str(token_format.tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    dtype = (
        np.uint16
        if max(token_format.end_id, *tokenizer.get_vocab().values()) < 2**16
        else np.uint32
    )
    encode = make_text_encoder(tokenizer, token_format.by_word, dtype)
    packer = _SequencePacker(token_format, dtype)
    full_batches = (
        sequences
        for docs in chain([first_batch], batches)
        for chunk in slice_by_weight(
            pc.binary_length(docs["text"]).to_numpy(), SLICE_BYTES
        )
        for sequences in packer.add(docs["doc_id"][chunk], encode(docs["text"][chunk]))
    )
    filesystem, folder = _file_system(folder_uri)
    file_number = first_batch["range"][0].as_py()
    file_name = f"part-{file_number:06d}.arrows"
    temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with (
        filesystem.open_output_stream(temp_path) as sink,
        pa.ipc.new_stream(sink, packer.schema) as writer,
    ):
        for sequences in chain(full_batches, packer.rest()):
            writer.write_batch(sequences)
    filesystem.move(temp_path, f"{folder}/{file_name}")
    yield pa.RecordBatch.from_pylist(
        [{"number": file_number, "file": file_name, **packer.totals}]
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    token_format: TokenFormat,
    documents_per_file: int = 2**14,
) -> DataFrame:
    """Tokenize ``docs`` into a new folder accessible to all executors, and return its manifest.

    The manifest has one row per file, with its ``number``, ``file`` name, ``n_documents``,
    ``n_tokens``, ``n_sequences`` and ``start`` (the total tokens in all earlier files). A null or
    empty text is encoded as just the end id. Null ids sort first, rows with the same id are ordered
    by text, and other columns are not read. A task must fit its longest text in memory, along with
    that text's words and token ids. Fails if the folder already has a manifest.
    """
    spark = docs.sparkSession
    ship_package_to_executors(spark)
    folder_uri = StoragePath(spark, folder).uri()
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_as_utf8().alias("text")
    )
    ranges = KeyRanges(texts, F.struct("doc_id"), documents_per_file)
    file_stats = (
        ranges.deal(texts.withColumn("range", ranges.range_of(F.struct("doc_id"))))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            lambda batches: _write_file(batches, folder_uri, token_format),
            "number long, file string, n_documents long, n_tokens long, n_sequences long",
        )
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("number")) - F.col("n_tokens")
    file_stats.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


class TokenFile:
    """Zero-copy random access to the sequences of one file on a mounted disk."""

    def __init__(self, path: str) -> None:
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))

    def __len__(self) -> int:
        return sum(map(len, self._batches))

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of the memory-mapped file."""
        if index < 0:
            raise IndexError("sequences are numbered from 0")
        batch_index, row = divmod(index, len(self._batches[0]))
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


def _read_file(uri: str, start_offset: int) -> Iterator[pa.RecordBatch]:
    filesystem, path = _file_system(uri)
    pending_ids = np.empty(0, "<u4")
    with filesystem.open_input_stream(path) as source:
        for batch in pa.ipc.open_stream(source):
            unpadded_ids = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            ids = np.concatenate([pending_ids, unpadded_ids.to_numpy()], dtype="<u4")
            end_rows = pc.list_parent_indices(batch["doc_stops"]).to_numpy()
            doc_ends = (
                end_rows * batch["input_ids"].type.list_size
                + flatten_list_array(batch["doc_stops"])[0]
            )
            offsets = np.append(0, len(pending_ids) + doc_ends)
            buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
            packed = pa.Array.from_buffers(
                pa.large_binary(), len(doc_ends), buffers
            ).cast(pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": start_offset + offsets[:-1],
                    "ids": packed,
                }
            )
            pending_ids, start_offset = ids[offsets[-1] :], start_offset + offsets[-1]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's documents as ``doc_id``, ``start`` and ``ids``, using one task per file.

    ``start`` is the total number of tokens in all earlier documents. ``ids`` holds the document's
    token ids, including the end id, as little-endian unsigned 32-bit integers.
    """
    ship_package_to_executors(spark)
    folder_uri = StoragePath(spark, folder).uri()
    manifest = spark.read.parquet(f"{folder}/manifest")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_file(f"{folder_uri}/{entry['file']}", entry["start"])

    partitioned = manifest.repartitionById(
        max(manifest.count(), 1), F.col("number").cast("int")
    )
    return partitioned.mapInArrow(read_files, "doc_id long, start long, ids binary")
