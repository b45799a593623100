"""Text quality filters based on word counts, repetition and the fertility of public tokenizers.

Prose has a stable number of characters per token for a given vocabulary. Markup, all-caps text,
encoded data and mojibake need far more tokens or trigger byte fallback, and repetitive text uses
few distinct tokens. Typical values vary by language, so the accepted ranges (bands) are fitted on
the corpus itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    percentile,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from reviewrec.llm import ragged
from reviewrec.llm.characters import SCRIPTS, script_numbers
from reviewrec.llm.documents import WORD_PATTERN, doc_id, map_texts, valid_utf8_text
from reviewrec.llm.texts import (
    Tokens,
    decode_code_points,
    tokens_from_lists,
    split_words,
)
from reviewrec.llm.vocabularies import SentencePieceVocabulary, TiktokenVocabulary
from reviewrec.runtime import prepare_lookup, checkpoint_to_parquet

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Short texts cannot reach a high entropy, so it is normalized by length up to this many tokens.
ENTROPY_TOKENS = 256
BAND_IQR_MULTIPLIER = 3.0
MIN_BAND_ROWS = 30

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRIC_COLUMNS = ("chars_per_token", "fallback_share", "token_entropy")


@dataclass(frozen=True)
class _BandSpec:
    """Band settings for a metric: which bounds apply, and the minimum margin past the quartiles."""

    measure: str
    margin: float
    low: bool = True
    high: bool = True


_BAND_SPECS = (
    _BandSpec("chars_per_token", margin=0.4),
    _BandSpec("fallback_share", margin=0.05, low=False),
    _BandSpec("token_entropy", margin=0.25, high=False),
)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = tokens_from_lists(pc.split_pattern(texts, "\n"))
    has_words = pc.match_substring_regex(lines.vocabulary, WORD_PATTERN).to_numpy(
        False
    )[lines.codes]
    keys, counts = ragged.value_counts(
        (ragged.parent_indices(lines.bounds) << 32 | lines.codes)[has_words]
    )
    return ragged.segment_sums(
        counts - 1, np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
    )


def _count_repeated_words(words: Tokens) -> np.ndarray:
    """Count the words in each text covered by an n-gram that repeats within that text."""
    starts = ragged.window_starts(words.bounds, REPEAT_WORDS)
    ngram_codes = ragged.parent_indices(words.bounds)[starts]
    for offset in range(REPEAT_WORDS):
        ngram_codes = ragged.factorize(
            ngram_codes * len(words.vocabulary) + words.codes[starts + offset]
        )
        is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
        starts = starts[is_repeated]
        ngram_codes = ngram_codes[is_repeated]
    starts, ends = ragged.merge_spans(starts, starts + REPEAT_WORDS, words.bounds)
    return ragged.segment_sums(ends - starts, np.searchsorted(starts, words.bounds))


def _counts(texts: pa.Array, words: Tokens) -> list[np.ndarray]:
    data, offsets = ragged.from_binary(words.vocabulary)
    return [
        np.diff(words.bounds),
        words.total(pc.utf8_length(words.vocabulary)),
        words.total(
            ragged.segment_sums(np.isin(np.arange(256), list(SYMBOLS))[data], offsets)
        ),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    ]


def _detect_dominant_scripts(texts: pa.Array, script_lookup: np.ndarray) -> pa.Array:
    code_points, offsets = decode_code_points(texts)
    bin_indices = ragged.parent_indices(offsets) * len(SCRIPTS) + script_lookup.take(
        code_points, mode="clip"
    )
    letter_counts = np.bincount(
        bin_indices, minlength=len(texts) * len(SCRIPTS)
    ).reshape(len(texts), -1)
    letter_counts[:, 0] = 0
    return pa.array(SCRIPTS).take(letter_counts.argmax(axis=1))


def _compute_fertility_metrics(
    token_ids: np.ndarray,
    offsets: np.ndarray,
    n_chars: np.ndarray,
    is_fallback: np.ndarray,
) -> list[np.ndarray]:
    """Compute characters per token, fallback share and normalized entropy for one vocabulary."""
    n_tokens = np.maximum(np.diff(offsets), 1)
    keys, counts = ragged.value_counts(ragged.parent_indices(offsets) << 32 | token_ids)
    count_offsets = np.searchsorted(keys, np.arange(len(offsets)) << 32)
    entropy = (
        np.log2(n_tokens)
        - ragged.segment_sums(counts * np.log2(counts), count_offsets) / n_tokens
    )
    return [
        n_chars / n_tokens,
        ragged.segment_sums(is_fallback[token_ids], offsets) / n_tokens,
        np.maximum(entropy, 0) / np.log2(np.clip(n_tokens, 2, ENTROPY_TOKENS)),
    ]


def compute_text_metrics(
    docs: DataFrame,
    vocabularies: Sequence[SentencePieceVocabulary | TiktokenVocabulary],
) -> DataFrame:
    """Compute each text's counts, dominant script and fertility in one pass without a shuffle.

    ``chars_per_token``, ``fallback_share`` and ``token_entropy`` are arrays with one value per
    vocabulary. They are computed over words, so whitespace is ignored. Entropy is normalized by
    the maximum possible for the text's token count, with the count capped at `ENTROPY_TOKENS`.
    Texts without words get all zeros, and texts without letters get the script ``None``.
    """
    script_lookup = script_numbers()
    fallback_masks = [vocabulary.fallback_flags() for vocabulary in vocabularies]

    def compute_batch(texts: pa.Array) -> list:
        words = split_words(texts)
        counts = _counts(texts, words)
        metrics = [
            _compute_fertility_metrics(
                *vocabulary.encode_words(words), counts[1], is_fallback
            )
            for vocabulary, is_fallback in zip(vocabularies, fallback_masks)
        ]
        offsets = len(vocabularies) * np.arange(len(texts) + 1)
        metric_arrays = [
            ragged.to_lists(np.column_stack(values).ravel(), offsets)
            for values in zip(*metrics)
        ]
        return [*counts, _detect_dominant_scripts(texts, script_lookup), *metric_arrays]

    schema_fields = [
        *[f"{name} bigint" for name in _COUNT_COLUMNS],
        "script string",
        *[f"{name} array<double>" for name in _METRIC_COLUMNS],
    ]
    texts_df = docs.select(
        doc_id(), col("lang").cast("string").alias("lang"), valid_utf8_text()
    )
    too_short = col("n_words") < MIN_WORDS
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return map_texts(texts_df, compute_batch, ", ".join(schema_fields)).withColumn(
        "base_failed", too_short | too_repetitive
    )


def _concat_metrics() -> Column:
    return concat(*[spec.measure for spec in _BAND_SPECS])


def fit_bands(
    metrics_df: DataFrame,
    group_cols: Sequence[str],
    n_vocabularies: int,
    iqr_multiplier: float = BAND_IQR_MULTIPLIER,
    min_rows: int = MIN_BAND_ROWS,
) -> DataFrame:
    """Fit metric ``bands`` for each group with at least ``min_rows`` texts passing the base rules.

    A band extends ``iqr_multiplier`` interquartile ranges beyond the quartiles. Quartiles are exact
    for values rounded to two decimals, which reduces a group of any size to a small histogram.
    """
    histograms = (
        metrics_df.filter(~col("base_failed"))
        .select(*group_cols, posexplode(_concat_metrics()).alias("slot", "value"))
        .groupBy(*group_cols, "slot", F.round("value", 2).alias("value"))
        .count()
    )
    quartiles = (
        histograms.groupBy(*group_cols, "slot")
        .agg(percentile("value", [0.25, 0.75], col("count")), F.sum("count"))
        .toDF(*group_cols, "slot", "quartiles", "rows")
        .filter(col("rows") >= min_rows)
    )
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]

    def build_band(spec: _BandSpec) -> Column:
        margin = greatest(iqr_multiplier * (q3 - q1), lit(spec.margin))
        low = q1 - margin if spec.low else lit(-np.inf)
        high = q3 + margin if spec.high else lit(np.inf)
        return struct(
            "slot",
            lit(spec.measure).alias("measure"),
            low.alias("low"),
            high.alias("high"),
        )

    slot_band = array(*map(build_band, _BAND_SPECS))[
        (col("slot") / n_vocabularies).cast("int")
    ]
    return quartiles.groupBy(*group_cols).agg(
        sort_array(collect_list(slot_band)).alias("bands")
    )


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[SentencePieceVocabulary | TiktokenVocabulary],
    iqr_multiplier: float = BAND_IQR_MULTIPLIER,
    min_rows: int = MIN_BAND_ROWS,
) -> DataFrame:
    """Return the `compute_text_metrics` columns, the outlier metrics (``outside``) and ``kept``.

    Each text is checked against the bands for its ``lang`` and script. If it has no language or
    that group is too small, the bands for its script are used; if that group is also too small, no
    band applies. A text is kept if it passes the base length and repetition rules and falls within
    every band, bounds inclusive.

    Null texts are treated as empty, null ids are preserved, and duplicate rows each produce a
    result. Other columns are not read, and empty input returns no rows.
    """
    metrics_df, _ = checkpoint_to_parquet(
        compute_text_metrics(docs, vocabularies), "text-measures"
    )
    joined_df = metrics_df
    for name, group_cols in {
        "by_language": ["lang", "script"],
        "by_script": ["script"],
    }.items():
        bands = fit_bands(
            metrics_df, group_cols, len(vocabularies), iqr_multiplier, min_rows
        )
        joined_df = joined_df.join(
            prepare_lookup(bands.withColumnRenamed("bands", name)), group_cols, "left"
        )
    violations = zip_with(
        _concat_metrics(),
        coalesce("by_language", "by_script", array()),
        lambda value, band: when(
            ~value.between(band["low"], band["high"]), band["measure"]
        ),
    )
    outlier_metrics = array_distinct(array_compact(violations))
    return joined_df.select(
        *metrics_df.columns, outlier_metrics.alias("outside")
    ).withColumn("kept", ~col("base_failed") & (size("outside") == 0))
