"""Executor-side text helpers: size-bounded chunking and byte, character and word access."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewrec.llm import ragged

CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, so the row count of a chunk is bounded too.
ROW_BYTES = 128


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` bytes; an oversized text gets its own slice."""
    yield from ragged.slices_by_size(
        pc.binary_length(texts).to_numpy() + ROW_BYTES, chunk_bytes
    )
    # Workers are reused across stages, and each allocator would otherwise retain its peak memory.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column to keep intermediate arrays small."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens of a batch of texts; ``codes`` index into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array, offsets: np.ndarray) -> Tokens:
        encoded = values.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def without_empty(self) -> Tokens:
        """Drop empty-string tokens."""
        non_empty = pc.binary_length(self.vocabulary).to_numpy() > 0
        codes = np.where(non_empty, np.cumsum(non_empty, dtype=np.int32) - 1, -1)[
            self.codes
        ]
        offsets = self.bounds - np.searchsorted(np.flatnonzero(codes < 0), self.bounds)
        return Tokens(self.vocabulary.filter(non_empty), codes[codes >= 0], offsets)

    def total(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``values``, given per vocabulary entry, over the tokens of each text."""
        return ragged.segment_sums(np.asarray(values)[self.codes], self.bounds)


def tokens_from_lists(lists: pa.Array) -> Tokens:
    return Tokens.of(
        lists.flatten(),
        ragged.lengths_to_offsets(pc.list_value_length(lists).to_numpy()),
    )


def split_words(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    return tokens_from_lists(pc.ascii_split_whitespace(texts)).without_empty()


def find_word_offsets(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words that `split_words` produces."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = in_word[:-1] & in_word[1:]
    mid_word[text_offsets] = False
    return (
        np.flatnonzero(in_word & ~mid_word[:-1]),
        np.flatnonzero(in_word & ~mid_word[1:]) + 1,
    )


def decode_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode valid UTF-8 texts into (code points, per-text offsets)."""
    utf32 = ragged.from_binary(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), ragged.lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset from 0 to ``len(data)`` as a little-endian uint64.

    The data is zero-padded at the end. The windows overlap in memory, so the view is no larger than
    the padded data.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
