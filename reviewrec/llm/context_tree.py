"""Score texts with a byte-level language model using context-tree weighting (CTW).

Each byte is predicted as eight binary decisions. Each decision, conditioned on the preceding bits,
has a context tree over the previous byte, the previous two bytes, and so on. Every node stores a
Krichevsky-Trofimov (KT) estimate and is weighted against its children by the likelihood each
assigns to the training bits. This gives a mixture over all prunings of the tree. See Willems,
Shtarkov and Tjalkens, "The Context-Tree Weighting Method: Basic Properties" (1995).

The weights depend only on counts, so training reduces to counting n-grams (a full context plus the
next byte). Subtrees are partitioned by the two most recent context bytes and weighted in separate
tasks. The levels above them (the trunk) have at most 257 nodes for each of the 255 decisions,
regardless of corpus size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, shiftright, xxhash64

from reviewrec.llm import ragged
from reviewrec.llm.counts import count_tokens, sum_token_values
from reviewrec.llm.texts import Tokens, sliding_uint64_view
from reviewrec.runtime import parallelism, checkpoint_to_parquet

DEPTH = 4
MAX_DEPTH = 6
# This byte never occurs in UTF-8. It marks the end of each text and left-pads initial contexts.
BOUNDARY = 0xFF

_TRUNK_LEVELS = 2
# Most subtrees are tiny, so they are processed in batches of about this many n-grams.
_BATCH_NGRAMS = 1 << 15


def _encode_ngrams(texts: pa.Array, depth: int) -> Tokens:
    """Pack each byte and its context into an integer, with more recent bytes in higher bits."""
    data, offsets = ragged.from_binary(pc.ascii_lower(texts))
    pad_indices = np.concatenate(
        [np.zeros(depth, np.int64), np.repeat(offsets[1:], depth)]
    )
    padded = np.insert(data, pad_indices, BOUNDARY)
    lengths = np.diff(offsets) + 1
    starts = ragged.concat_ranges(
        offsets[:-1] + depth * np.arange(len(lengths)), lengths
    )
    ngrams = sliding_uint64_view(padded)[starts] & (1 << 8 * (depth + 1)) - 1
    return Tokens.of(
        pa.array(ngrams.view(np.int64)), ragged.lengths_to_offsets(lengths)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values])[inverse]


@dataclass(frozen=True)
class _TreeLevel:
    """Tree nodes at one depth. Each key packs the decision, then the context, oldest byte last.

    ``own`` is the mixture weight of a node's KT estimate; its children have weight ``1 - own``.
    """

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own: np.ndarray

    @classmethod
    def of(
        cls,
        keys: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        child_log_probs: np.ndarray | None,
    ) -> _TreeLevel:
        """Build a level by aggregating counts per key. ``child_log_probs`` is None for leaves."""
        keys, nodes = np.unique(keys, return_inverse=True)
        zeros = np.bincount(nodes, zeros)
        ones = np.bincount(nodes, ones)
        log_kt = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
        log_kt -= _log_gamma(zeros + ones + 1) + math.log(math.pi)
        if child_log_probs is None:
            return cls(keys, zeros, ones, log_kt, np.ones(len(keys)))
        log_total = np.logaddexp(log_kt, np.bincount(nodes, child_log_probs))
        return cls(
            keys, zeros, ones, log_total - math.log(2), np.exp(log_kt - log_total)
        )

    def parents(self) -> _TreeLevel:
        return _TreeLevel.of(self.keys >> 8, self.zeros, self.ones, self.log_weighted)

    def mix(
        self, keys: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return the probability of ``bits`` at ``keys``, mixing node and child estimates."""
        nodes = np.searchsorted(self.keys, keys)
        zeros = self.zeros[nodes]
        ones = self.ones[nodes]
        weight = self.own[nodes]
        estimate = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        return weight * estimate + (1 - weight) * child_probs


def _compute_subtree_weights(
    batch: pa.Table, depth: int, position: int
) -> tuple[np.ndarray, np.ndarray, list[_TreeLevel]]:
    """Return each n-gram's leaf key and bit at ``position``, plus the subtree levels bottom-up."""
    ngrams = batch["token"].to_numpy()
    counts = batch["count"].to_numpy()
    symbols, contexts = np.divmod(ngrams, 1 << 8 * depth)
    # Prefixing the preceding bits with a 1 gives each decision a unique id from 1 to 255.
    keys = (256 | symbols) >> (8 - position) << 8 * depth | contexts
    bits = symbols >> (7 - position) & 1
    levels = [_TreeLevel.of(keys, counts * (1 - bits), counts * bits, None)]
    for _ in range(depth - _TRUNK_LEVELS):
        levels.append(levels[-1].parents())
    return keys, bits, levels


def _compute_subtree_roots(batch: pa.Table, depth: int) -> pa.Table:
    roots = [
        _compute_subtree_weights(batch, depth, position)[2][-1] for position in range(8)
    ]
    return pa.concat_tables(
        pa.table(
            {
                "keys": r.keys >> 8,
                "zeros": r.zeros,
                "ones": r.ones,
                "below": r.log_weighted,
            }
        )
        for r in roots
    )


def _with_log_probabilities(
    batch: pa.Table, depth: int, trunk: list[_TreeLevel]
) -> pa.Table:
    log_probs = np.zeros(len(batch))
    for position in range(8):
        keys, bits, levels = _compute_subtree_weights(batch, depth, position)
        probability = 0.5
        for level in levels + trunk:
            probability = level.mix(keys, bits, probability)
            keys = keys >> 8
        log_probs += np.log10(probability)
    return batch.select(["token", "count"]).append_column("value", pa.array(log_probs))


def _compute_ngram_log_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Extend (token, count) with the conditional log10 probability of each n-gram's last byte."""
    subtree_key = shiftright("token", 8 * (depth - _TRUNK_LEVELS)) % (
        1 << 8 * _TRUNK_LEVELS
    )
    n_batches = max(
        counts.count() // _BATCH_NGRAMS, 4 * parallelism(counts.sparkSession)
    )
    subtrees = counts.withColumn(
        "bunch", pmod(xxhash64(subtree_key), n_batches)
    ).groupBy("bunch")
    roots = subtrees.applyInArrow(
        lambda batch: _compute_subtree_roots(batch, depth),
        "keys bigint, zeros double, ones double, below double",
    )
    totals = roots.groupBy("keys").agg(
        F.sum("zeros"),
        F.sum("ones"),
        F.sum(col("below").cast("decimal(28,12)")).cast("double"),
    )
    level_one = _TreeLevel.of(
        *[column.to_numpy() for column in totals.toArrow().columns]
    )
    trunk = [level_one, level_one.parents()]
    return subtrees.applyInArrow(
        lambda batch: _with_log_probabilities(batch, depth, trunk),
        "token bigint, count bigint, value double",
    )


def score_with_context_tree(
    docs: DataFrame, is_train: Column, depth: int = DEPTH
) -> DataFrame:
    """Fit a model with up to ``depth`` context bytes on ``is_train`` rows and score every text.

    Texts are encoded as UTF-8 with ASCII letters lowercased and an end marker appended. The model
    is not updated during scoring, so scores are independent of row order. Each task loads complete
    subtrees of at most 256 ** (depth - 1) distinct n-grams each, regardless of their frequency.

    Returns (doc_id, text_hash, n_bytes, score, bits_per_byte). ``score`` is the log10 probability
    and ``bits_per_byte`` is the code length per byte, counting the end marker as one byte. An empty
    text consists of only the end marker. With no training rows, every byte costs eight bits.

    Null text is treated as empty, null ids are kept, and duplicate rows each get a result. Other
    columns are ignored, and empty input produces no rows.
    """
    if not _TRUNK_LEVELS <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {_TRUNK_LEVELS} to {MAX_DEPTH}")
    tokenize = partial(_encode_ngrams, depth=depth)
    counts, counts_path = checkpoint_to_parquet(
        count_tokens(docs, tokenize, "bigint", is_train), "gram-counts"
    )
    model, _ = checkpoint_to_parquet(
        _compute_ngram_log_probabilities(counts, depth), "gram-probabilities"
    )
    counts_path.remove()
    return sum_token_values(docs, tokenize, model).select(
        "doc_id",
        "text_hash",
        (col("n_tokens") - 1).alias("n_bytes"),
        col("total").alias("score"),
        (-col("total") * math.log2(10) / col("n_tokens")).alias("bits_per_byte"),
    )
