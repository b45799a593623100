"""Token ids packed into fixed-length sequences in Arrow stream files, for training data loaders.

An output folder contains pairs of files and a Parquet ``manifest`` that lists them in order:

- ``*.tokens.arrows`` has record batches of fixed-size lists: ``input_ids``, ``attention_mask``
  (false for the padding of the file's last sequence) and ``document_start``. Documents are packed
  contiguously, each terminated by the EOS id. Files are uncompressed, so `TokenFile` can return
  any sequence as a zero-copy view of the memory-mapped file.
- ``*.docs.arrows`` has the ``doc_id`` and ``n_tokens`` of those documents.

Each task attempt writes to a unique file name, and only successful attempts are committed to the
manifest. A lost executor may leave an orphaned file, but the manifest never lists a partial or
duplicate one.
"""

from __future__ import annotations

import itertools
import math
import os
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat, crc32, expr, lit

from reviewrec import folders
from reviewrec.llm import ragged
from reviewrec.llm.documents import doc_id, count_text_bytes, valid_utf8_text
from reviewrec.llm.texts import Tokens, chunk_batches, split_words
from reviewrec.llm.vocabularies import JsonVocabulary
from reviewrec.runtime import parallelism

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
TEXT_BYTES_PER_FILE = 64 << 20

_CHUNK_BYTES = 2 << 20
_CHUNK_TOKENS = 1 << 20
_PARTS_PER_RUN = 1024
_INDEX_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})
_MANIFEST_SCHEMA = "part bigint, name string, n_documents bigint, n_tokens bigint, batch_offsets array<bigint>"
_SPACING_PROBE = " It's  a\ttest,\r\nof 12 words\x0bor\x0cso. "


def _resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-qualified URI."""
    if uri.startswith("/"):
        return LocalFileSystem(), uri
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def _open(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_arrow_path(uri)
    is_local = isinstance(file_system, LocalFileSystem)
    return pa.memory_map(path) if is_local else file_system.open_input_file(path)


def _open_output_stream(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_arrow_path(uri)
    return file_system.open_output_stream(path)


class _SequenceWriter:
    """Packs a stream of token ids into batches of sequences and records each batch's offset."""

    def __init__(
        self, sink: pa.NativeFile, id_type: np.dtype, length: int, batch_sequences: int
    ):
        self.batch_offsets: list[int] = []
        self._sink = sink
        self._length = length
        self._batch_tokens = length * batch_sequences
        self._ids = np.zeros(0, id_type)
        self._opens = np.zeros(0, bool)
        schema = self._batch(0).schema
        self._schema_bytes = schema.serialize().size
        self._stream = pa.ipc.new_stream(sink, schema)

    def _batch(self, n_tokens: int) -> pa.RecordBatch:
        def to_sequences(values: np.ndarray) -> pa.Array:
            padded = np.pad(values, (0, -n_tokens % self._length))
            return pa.FixedSizeListArray.from_arrays(pa.array(padded), self._length)

        return pa.record_batch(
            {
                "input_ids": to_sequences(self._ids[:n_tokens]),
                "attention_mask": to_sequences(np.ones(n_tokens, bool)),
                "document_start": to_sequences(self._opens[:n_tokens]),
            }
        )

    def _write(self, n_tokens: int) -> None:
        # The schema is written lazily, together with the first batch.
        self.batch_offsets.append(self._sink.tell() or self._schema_bytes)
        self._stream.write_batch(self._batch(n_tokens))
        self._ids, self._opens = self._ids[n_tokens:], self._opens[n_tokens:]

    def add(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        is_doc_start = np.zeros(len(ids), bool)
        is_doc_start[offsets[:-1]] = True
        self._ids = np.concatenate([self._ids, ids.astype(self._ids.dtype)])
        self._opens = np.concatenate([self._opens, is_doc_start])
        while len(self._ids) >= self._batch_tokens:
            self._write(self._batch_tokens)

    def close(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        self._stream.close()


class TokenFile:
    """Random access to the sequences of one file, given its ``batch_offsets`` from the manifest.

    Local files are memory-mapped for zero-copy reads; remote files are read one batch at a time.
    """

    def __init__(self, uri: str, batch_offsets: Sequence[int]):
        self._source = _open(uri)
        self._offsets = batch_offsets
        self._schema = pa.ipc.open_stream(self._source).schema
        self.sequence_length = self._schema.field("input_ids").type.list_size
        self._batch_sequences = len(self._batch(0))
        self._size = self._batch_sequences * (len(batch_offsets) - 1) + len(
            self._batch(-1)
        )

    def _batch(self, batch_index: int) -> pa.RecordBatch:
        self._source.seek(self._offsets[batch_index])
        return pa.ipc.read_record_batch(pa.ipc.read_message(self._source), self._schema)

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return the token ids and both masks of one sequence."""
        batch_index, row = divmod(range(self._size)[index], self._batch_sequences)
        batch = self._batch(batch_index)
        return {name: batch[name][row].values for name in self._schema.names}

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range ``[start, stop)``, which may span sequences."""
        batch_tokens = self._batch_sequences * self.sequence_length
        batch_indices = range(start // batch_tokens, (stop - 1) // batch_tokens + 1)
        ids = np.concatenate(
            [self._batch(i)["input_ids"].flatten().to_numpy() for i in batch_indices]
        )
        return ids[start % batch_tokens :][: stop - start]


def _split_words_and_punctuation(texts: pa.Array) -> Tokens:
    """Split on whitespace and between a letter and a period or comma, for fewer distinct words."""
    data, offsets = ragged.from_binary(texts)
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    lowered = data[before_punct] | 0x20
    splits = before_punct[(lowered >= ord("a")) & (lowered <= ord("z"))] + 1
    spaced = ragged.to_binary(
        np.insert(data, splits, 0x20), offsets + np.searchsorted(splits, offsets)
    )
    return split_words(spaced.view(pa.string()))


def _validate_word_wise_encoding(vocabulary: JsonVocabulary) -> None:
    probe = pa.array([_SPACING_PROBE])
    word_wise_ids, _ = vocabulary.encode_words(_split_words_and_punctuation(probe))
    if not np.array_equal(vocabulary.encode_texts(probe)[0], word_wise_ids):
        raise ValueError(
            f"{vocabulary.name} does not start afresh at white space and punctuation"
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | os.PathLike,
    eos_id: int,
    word_wise: bool = False,
    sequence_length: int = SEQUENCE_LENGTH,
    batch_sequences: int = BATCH_SEQUENCES,
    text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
) -> None:
    """Tokenize each text, append ``eos_id`` and write the ids in ascending ``doc_id`` order.

    ``folder`` must be shared by all executors and must not already contain a manifest. Set
    ``word_wise`` for a tokenizer that drops whitespace and splits letters from punctuation: the ids
    are the same, but each distinct word is encoded only once. Ids are stored as uint16 if they all
    fit, and as uint32 otherwise.

    A null or empty text produces only the EOS id. Rows are not deduplicated; ties on id are ordered
    by the CRC-32 of the text, and null ids sort last. Other columns are not read, and empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = folders.qualify_path(spark, folder)
    vocabulary = JsonVocabulary(tokenizer_file)
    if word_wise:
        _validate_word_wise_encoding(vocabulary)
    id_type = np.dtype(
        np.uint16 if max(vocabulary.size - 1, eos_id) < 1 << 16 else np.uint32
    )
    # Workers reuse broadcast values across tasks, so this caches the loaded vocabulary per worker.
    worker_cache = spark.sparkContext.broadcast({})

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cached_vocabulary = worker_cache.value.setdefault("vocabulary", vocabulary)
        if word_wise:
            ids, offsets = cached_vocabulary.encode_words(
                _split_words_and_punctuation(texts)
            )
        else:
            ids, offsets = cached_vocabulary.encode_texts(texts)
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chunk_batches(batches, _CHUNK_BYTES)
        if (first_chunk := next(chunks, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        name = f"part-{partition_id:07d}-{uuid.uuid4().hex[:12]}"
        entry = {"part": partition_id, "name": name, "n_documents": 0, "n_tokens": 0}
        with (
            _open_output_stream(f"{folder}/{name}.tokens.arrows") as token_sink,
            _open_output_stream(f"{folder}/{name}.docs.arrows") as index_sink,
            pa.ipc.new_stream(index_sink, _INDEX_SCHEMA) as index_writer,
        ):
            token_writer = _SequenceWriter(
                token_sink, id_type, sequence_length, batch_sequences
            )
            for chunk in itertools.chain([first_chunk], chunks):
                ids, offsets = encode(chunk["text"])
                token_writer.add(ids, offsets)
                index_writer.write(
                    pa.record_batch([chunk["doc_id"], np.diff(offsets)], _INDEX_SCHEMA)
                )
                entry["n_documents"] += len(chunk)
                entry["n_tokens"] += len(ids)
            token_writer.close()
        yield pa.RecordBatch.from_pylist(
            [{**entry, "batch_offsets": token_writer.batch_offsets}]
        )

    n_partitions = max(
        parallelism(spark), math.ceil(count_text_bytes(docs) / text_bytes_per_file)
    )
    sort_keys = [asc_nulls_last("doc_id"), crc32(col("text").cast("binary"))]
    (
        docs.select(doc_id(), valid_utf8_text())
        .repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        .write.parquet(f"{folder}/manifest")
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file: its ``path`` without extension, counts and global token offset."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    manifest = manifest.withColumn("run", expr(f"part div {_PARTS_PER_RUN}"))

    def sum_preceding_tokens(window: WindowSpec) -> Column:
        return F.sum("n_tokens").over(window) - col("n_tokens")

    # Take the running total within runs of files, then across runs, to avoid a window over all files.
    runs = manifest.groupBy("run").agg(F.sum("n_tokens").alias("n_tokens"))
    runs = runs.select(
        "run", sum_preceding_tokens(Window.orderBy("run")).alias("start")
    )
    start = col("start") + sum_preceding_tokens(
        Window.partitionBy("run").orderBy("part")
    )
    path = concat(lit(f"{folders.qualify_path(spark, folder)}/"), "name")
    return (
        manifest.join(runs, "run")
        .withColumns({"path": path, "start": start})
        .drop("run")
    )


def _read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        token_file = TokenFile(f"{entry['path']}.tokens.arrows", entry["batch_offsets"])
        index = pa.ipc.open_stream(_open(f"{entry['path']}.docs.arrows")).read_all()
        doc_ids = index["doc_id"].combine_chunks()
        lengths = index["n_tokens"].to_numpy()
        offsets = ragged.lengths_to_offsets(lengths)
        for row_slice in ragged.slices_by_size(lengths, _CHUNK_TOKENS):
            token_ids = token_file.ids(
                offsets[row_slice.start], offsets[row_slice.stop]
            ).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[row_slice],
                    "start": entry["start"] + offsets[row_slice],
                    "n_tokens": lengths[row_slice],
                    "ids": ragged.to_binary(
                        token_ids, 4 * ragged.lengths_to_offsets(lengths[row_slice])
                    ),
                }
            )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids) for every document in the token files of ``folder``.

    ``start`` is the document's global token offset, excluding padding. ``ids`` holds its token ids,
    including the EOS id, as little-endian unsigned 32-bit integers.
    """
    manifest = read_manifest(spark, folder)
    return manifest.repartitionById(
        max(1, manifest.count()), col("part").cast("int")
    ).mapInArrow(
        _read_parts, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
