"""Test benchmark decontamination against a brute-force comparison of all n-gram pairs."""

import itertools
import random

import numpy as np
import pyarrow.parquet as pq
import regex
from numpy.lib.stride_tricks import sliding_window_view

from reviewrec.llm import decontamination, jobs
from reviewrec.runtime import BROADCAST_SETTING
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import Doc

SUBSTITUTIONS_BY_LENGTH = {8: 0, 9: 0, 10: 0, 11: 1, 12: 1, 13: 2}


def hash_normalized_words(text):
    words = (
        regex.sub(r"[^\p{L}\p{N}]", "", word.lower())
        for word in corpus.split_words(text)
    )
    return np.array([hash(word) for word in words if word])


def find_expected_overlaps(docs, benchmark):
    items = [(item_id, hash_normalized_words(text)) for item_id, text in benchmark]
    for doc in docs:
        doc_hashes = hash_normalized_words(doc.text)
        matched_positions = set()
        matched_ids = []
        for item_id, item_hashes in items:
            length = min(len(item_hashes), 13)
            if 8 <= length <= len(doc_hashes):
                doc_ngrams = sliding_window_view(doc_hashes, length)
                item_ngrams = sliding_window_view(item_hashes, length)
                min_mismatches = (
                    (doc_ngrams[:, None] != item_ngrams).sum(axis=2).min(axis=1)
                )
                for start in np.flatnonzero(
                    min_mismatches <= SUBSTITUTIONS_BY_LENGTH[length]
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids.append(item_id)
        yield doc.doc_id, bool(matched_ids), len(doc_hashes), len(
            matched_positions
        ), min(matched_ids, default=None)


def run_decontamination(spark, docs, benchmark):
    benchmark_df = spark.createDataFrame(benchmark, "item_id bigint, text string")
    result_df = decontamination.find_contamination(
        corpus.create_docs_df(spark, docs), benchmark_df
    )
    return result_df.select(
        "doc_id", "contaminated", "n_words", "n_matched_words", "item_id"
    )


def test_overlaps_match_brute_force(spark, corpus_dir):
    benchmark = zip(
        *pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pydict().values()
    )
    expected = list(find_expected_overlaps(corpus.read(corpus_dir), benchmark))
    assert_same_rows(jobs.flag_benchmark_overlaps(spark, corpus_dir), expected)


def test_matches_allow_at_most_two_substitutions_at_any_position(spark):
    item_words = [f"word{pos}" for pos in range(13)]
    substitutions = [
        c for count in range(4) for c in itertools.combinations(range(13), count)
    ]
    docs = [
        Doc(
            i,
            "Intro: "
            + ", ".join(
                "X" if pos in c else w.upper() for pos, w in enumerate(item_words)
            ),
        )
        for i, c in enumerate(substitutions)
    ]
    actual_df = run_decontamination(spark, docs, [(1, " ".join(item_words))]).select(
        "doc_id", "contaminated"
    )
    assert_same_rows(actual_df, [(i, len(c) <= 2) for i, c in enumerate(substitutions)])


def test_variable_length_items_with_saturated_filter_and_no_broadcast(
    spark, settings, monkeypatch
):
    settings({BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    rng = random.Random(1)
    benchmark = [(n, " ".join(rng.choices("ab", k=n))) for n in range(5, 16)]
    docs = [
        Doc(i, " ".join(rng.choices("ab", k=rng.randint(0, 30)))) for i in range(300)
    ]
    assert_same_rows(
        run_decontamination(spark, docs, benchmark),
        list(find_expected_overlaps(docs, benchmark)),
    )


def test_handles_empty_benchmark_and_null_item_id(spark):
    docs = [Doc(1, corpus.generate_text(1, 20))]
    assert_same_rows(run_decontamination(spark, docs, []), [(1, False, 20, 0, None)])
    assert_same_rows(
        run_decontamination(spark, docs, [(None, docs[0].text)]),
        [(1, True, 20, 20, None)],
    )
