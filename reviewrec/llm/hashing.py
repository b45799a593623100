"""64-bit hashes of words and word windows, deterministic across machines and runs."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash


def hash_multiplier(seed: int) -> np.uint64:
    """Return a deterministic, pseudorandom odd multiplier for ``seed``."""
    return np.uint64(xxhash.xxh64_intdigest(b"", seed) | 1)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer so that the low bits also depend on the high bits."""
    values = (values ^ (values >> 32)) * hash_multiplier(0)
    return values ^ (values >> 29)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 128-bit hash of each word, as two rows of 64-bit halves."""
    digests = b"".join(
        map(xxhash.xxh3_128_digest, words.cast(pa.binary()).to_numpy(False))
    )
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, offsets: Iterable[int]
) -> np.ndarray:
    """Compute an order-sensitive hash of the words at ``offsets`` from each start position."""
    total = np.zeros(len(starts), np.uint64)
    for offset in offsets:
        total += hashes[offset:].take(starts) * hash_multiplier(offset)
    return mix_bits(total)
