"""Language identification using TF-IDF weighted character n-grams.

Document frequencies are computed over all labelled documents. The classifier is fitted on a
bounded sample and has a fixed number of hashed features, so it can be shipped to the executors and
prediction needs no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    greatest,
    length,
    lit,
    log1p,
    pmod,
    posexplode,
    shiftrightunsigned,
)

from reviewrec.functions.expressions import typed_literal
from reviewrec.llm import ragged
from reviewrec.llm.characters import folded_letters
from reviewrec.llm.documents import map_texts, text_hash, valid_utf8_text
from reviewrec.llm.hashing import hash_multiplier
from reviewrec.llm.softmax import Ftrl, SparseRows, fit_temperature, log_softmax
from reviewrec.llm.texts import chunk_slices, decode_code_points, chunk_batches
from reviewrec.runtime import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
SAMPLE_ROWS = 4000
MAX_LANGUAGES = 256
MIN_CONFIDENCE = 0.5
# Augment each sampled text with excerpts of these lengths, as short texts are harder to classify.
EXCERPT_CHARACTERS = (8, 16, 32, 96)
CALIBRATION_STRIDE = 5

_NUM_FEATURES = 1 << FEATURE_BITS
# Keep chunks small enough to pack a row index and a feature index into 32 bits.
_CHUNK_BYTES = 1 << 18
_BINS_PER_LOG_UNIT = 32
_DEFAULT_TRAINER = Ftrl()


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _count_ngrams(texts: pa.Array, fold_table: np.ndarray) -> SparseRows:
    """Count the hashed n-grams in each text, after padding both ends with a space."""
    characters, bounds = decode_code_points(
        pc.binary_join_element_wise(" ", texts, " ", "")
    )
    characters = fold_table.take(characters, mode="clip")
    row_prefixes = np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS
    char_prefixes = np.repeat(row_prefixes, np.diff(bounds))
    hashes = np.zeros(len(characters) + 1, np.uint32)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ characters[offset:]) * hash_multiplier(offset).astype(
            np.uint32
        )
        start_prefixes = char_prefixes[: len(hashes)]
        keys.append(
            (start_prefixes | hashes >> (32 - FEATURE_BITS))[
                start_prefixes == char_prefixes[offset:]
            ]
        )
    keys, counts = ragged.value_counts(np.concatenate(keys))
    columns = (keys % _NUM_FEATURES).astype(np.int32)
    return SparseRows(
        columns, counts, np.append(np.searchsorted(keys, row_prefixes), len(keys))
    )


def _compute_tfidf(
    texts: pa.Array, fold_table: np.ndarray, idf: np.ndarray
) -> SparseRows:
    """Compute L2-normalized TF-IDF vectors with sublinear term frequency scaling."""
    counts = _count_ngrams(texts, fold_table)
    weights = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.columns]
    norms = np.sqrt(ragged.segment_sums(weights * weights, counts.bounds)).astype(
        np.float32
    )
    weights /= np.repeat(norms, np.diff(counts.bounds))
    return SparseRows(counts.columns, weights, counts.bounds)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier; ``weights`` has one row of hashed features for each language."""

    languages: tuple[str, ...]
    folded: np.ndarray
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self) -> Column:
        """Return a (lang, score) struct: the most likely language of ``text`` and its probability.

        Ties are broken by language sort order. Texts that are null or contain no letters get
        ``und`` with score 0, as do all texts if the model has no languages. Predictions depend only
        on the full text, so identical texts get identical results.
        """
        names = pa.array([*self.languages, UNDETERMINED])

        @arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
            labels = np.full(len(texts), len(self.languages))
            scores = np.zeros(len(texts))
            for rows in chunk_slices(texts, _CHUNK_BYTES) if self.languages else ():
                logits = _compute_tfidf(texts[rows], self.folded, self.idf).times(
                    self.weights
                )
                labels[rows] = logits.argmax(axis=1)
                scores[rows] = np.exp(
                    log_softmax(logits / self.temperature).max(axis=1)
                )
            no_letters = ~has_letter.to_numpy(zero_copy_only=False)
            labels[no_letters], scores[no_letters] = len(self.languages), 0
            return pa.StructArray.from_arrays(
                [names.take(labels), scores], ["lang", "score"]
            )

        return predict_language(valid_utf8_text(), _has_letter(valid_utf8_text()))


def _compute_idf(labelled: DataFrame, fold_table: np.ndarray) -> np.ndarray:
    """Compute each feature's smoothed IDF. An extra, final counter holds the document count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            np.add.at(doc_freqs, _count_ngrams(chunk["text"], fold_table).columns, 1)
            doc_freqs[-1] += len(chunk)
        yield pa.record_batch(
            {"cell": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "cell bigint, texts bigint"
    )
    indices, counts = partial_counts.groupBy("cell").sum("texts").toArrow().columns
    doc_freqs = np.bincount(indices.to_numpy(), counts.to_numpy(), _NUM_FEATURES + 1)
    return (np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])) + 1).astype(np.float32)


def _sampling_key() -> Column:
    """Return a hash key shared by duplicate texts. The lowest keys per language are sampled."""
    return shiftrightunsigned(text_hash(), 1).alias("draw")


def _compute_sampling_cutoffs(
    labelled: DataFrame, sample_rows: int
) -> tuple[dict[str, int], int]:
    """Return the sampling key cutoff that fills each language's quota, and the quota itself.

    Cutoffs come from a log-scale histogram, so no single task has to rank an entire language.
    """
    histogram = materialize(
        labelled.select("lang", _sampling_key())
        .distinct()
        .groupBy("lang", floor(_BINS_PER_LOG_UNIT * log1p("draw")))
        .agg(F.max("draw"), F.count("*"))
    )
    num_languages = histogram.select("lang").distinct().count()
    if num_languages > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    cutoffs = {}
    sample_counts = Counter()
    quota = max(1, sample_rows // max(num_languages, 1))
    for lang, _, max_key, count in sorted(histogram.collect()):
        if sample_counts[lang] < quota:
            cutoffs[lang], sample_counts[lang] = max_key, sample_counts[lang] + count
    return cutoffs, quota


def _sample_examples(labelled: DataFrame, cutoffs: dict[str, int]) -> DataFrame:
    """Return (lang, draw, excerpt, text) for the distinct texts up to their language's cutoff."""
    excerpts = [
        col("text").substr(
            1 + pmod(F.hash("draw", lit(n)), greatest(length("text") - n, lit(1))),
            lit(n),
        )
        for n in EXCERPT_CHARACTERS
    ]
    return (
        labelled.withColumn("draw", _sampling_key())
        .filter(
            col("draw") <= typed_literal(cutoffs, "map<string, bigint>")[col("lang")]
        )
        .dropDuplicates(["lang", "draw"])
        .select(
            "lang",
            "draw",
            posexplode(F.array("text", *excerpts)).alias("excerpt", "text"),
        )
    )


def _sort_and_rank_sample(
    sample: pa.Table, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices sorted by (lang, draw, excerpt) and each text's rank in its language."""
    order = np.lexsort(
        (sample["excerpt"].to_numpy(), sample["draw"].to_numpy(), labels)
    )
    positions = np.arange(len(order)) - np.searchsorted(labels[order], labels[order])
    return order, 1 + positions // (1 + len(EXCERPT_CHARACTERS))


def fit_language_model(
    docs: DataFrame, sample_rows: int = SAMPLE_ROWS, trainer: Ftrl = _DEFAULT_TRAINER
) -> LanguageModel:
    """Fit a classifier on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Training uses at most ``sample_rows`` distinct texts, split evenly across languages with at
    least one each. Every fifth text is held out for temperature calibration. Raises ``ValueError``
    for more than `MAX_LANGUAGES` labels, which suggests ``lang`` is not a language column.
    """
    labelled = docs.select(col("lang").cast("string").alias("lang"), valid_utf8_text())
    labelled = labelled.filter(col("lang").isNotNull() & _has_letter(col("text")))
    cutoffs, quota = _compute_sampling_cutoffs(labelled, sample_rows)
    languages = tuple(cutoffs)
    fold_table = folded_letters()
    if not languages:
        return LanguageModel((), fold_table, np.ones(0), np.zeros((0, 0)), 1.0)
    idf = _compute_idf(labelled, fold_table)

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        features = _compute_tfidf(texts, fold_table, idf)
        return [
            ragged.to_lists(array, features.bounds)
            for array in (features.columns, features.values)
        ]

    examples = _sample_examples(labelled, cutoffs)
    sample = map_texts(
        examples, vectorize, "columns array<int>, values array<float>"
    ).toArrow()
    features = SparseRows(
        pc.list_flatten(sample["columns"]).to_numpy(),
        pc.list_flatten(sample["values"]).to_numpy(),
        ragged.lengths_to_offsets(pc.list_value_length(sample["columns"]).to_numpy()),
    )
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    order, ranks = _sort_and_rank_sample(sample, labels)
    order = order[ranks <= quota]
    is_calibration = ranks[ranks <= quota] % CALIBRATION_STRIDE == 0
    weights = trainer.fit(
        features, labels, order[~is_calibration], (len(languages), _NUM_FEATURES)
    )
    temperature = fit_temperature(
        features.take(order[is_calibration]).times(weights),
        labels[order[is_calibration]],
    )
    return LanguageModel(languages, fold_table, idf, weights, temperature)


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Keep rows with a language predicted at ``min_confidence`` or above, with all columns."""
    prediction = model.predict()
    return docs.filter(
        (prediction.lang != UNDETERMINED) & (prediction.score >= min_confidence)
    )
