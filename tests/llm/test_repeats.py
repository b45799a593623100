"""Test word- and byte-level deduplication against a brute-force sliding-window reference."""

import hashlib
import itertools
import os
import random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewrec.llm import jobs, jobs_sql, parcels
from reviewrec.llm.repeated_bytes import remove_repeated_bytes
from reviewrec.llm.repeated_passages import DIFFERENCE_COVERS, remove_repeated_passages
from reviewrec.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tests.comparison import assert_same_rows, assert_same_table
from tests.llm import corpus
from tests.llm.corpus import Doc


def flag_repeated_windows(docs, sequences, width, dedupe_within_doc):
    """Yield (doc, flags, retained elements), flagging elements in windows that occurred earlier."""
    windows_by_doc = [
        [sequence[pos : pos + width] for pos in range(len(sequence) - width + 1)]
        for sequence in sequences
    ]
    min_ranks = {}
    for doc, windows in zip(docs, windows_by_doc):
        for window in windows:
            min_ranks[window] = min(
                min_ranks.get(window, float("inf")), corpus.rank_of(doc)
            )
    for doc, sequence, windows in zip(docs, sequences, windows_by_doc):
        flags, seen = [False] * len(sequence), set()
        for pos, window in enumerate(windows):
            if (
                min_ranks[window] < corpus.rank_of(doc)
                or dedupe_within_doc
                and window in seen
            ):
                flags[pos : pos + width] = [True] * width
            seen.add(window)
        yield doc, flags, [
            element
            for element, is_duplicate in zip(sequence, flags)
            if not is_duplicate
        ]


def flag_repeated_words(docs, width):
    return flag_repeated_windows(
        docs, [tuple(corpus.split_words(d.text)) for d in docs], width, True
    )


def flag_repeated_bytes(docs, width):
    return flag_repeated_windows(
        docs, [(d.text or "").encode() for d in docs], width, False
    )


def flags_to_spans(flags):
    boundaries = np.flatnonzero(np.diff([False, *flags, False])).tolist()
    return [
        {"start": start, "end": end} for start, end in itertools.batched(boundaries, 2)
    ]


def generate_overlapping_docs(seed, alphabet):
    """Generate documents that share substrings of varying lengths and offsets."""
    rng, texts = random.Random(seed), [[]]
    for _ in range(80):
        text = []
        for _ in range(rng.randint(0, 5)):
            source = rng.choice([*texts, text])
            start = rng.randint(0, len(source))
            text += source[start : start + rng.randint(1, 90)]
            text += rng.choices(alphabet, k=rng.randint(0, 40))
        texts.append(text)
    return [
        Doc(i, "".join(text))
        for i, text in zip(rng.sample(range(999), len(texts)), texts)
    ]


def test_passage_dedup_matches_brute_force(spark, corpus_dir):
    expected = [
        (
            doc.doc_id,
            len(flags),
            sum(flags),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc, flags, retained_words in flag_repeated_words(
            corpus.read(corpus_dir), 20
        )
    ]
    assert_same_rows(jobs.cut_repeated_passages(spark, corpus_dir), expected)


def test_passage_dedup_matches_sql_reference(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
        )
        expected = connection.sql(
            jobs_sql.REMOVE_REPEATED_PASSAGES_SQL
        ).to_arrow_table()
    assert_same_table(jobs.cut_repeated_passages(spark, medium_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "window, fan_out", [(1, 99), (5, 5), (14, 99), (20, 3), (50, 99)]
)
def test_passage_dedup_at_arbitrary_offsets(spark, monkeypatch, window, fan_out):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    docs = generate_overlapping_docs(window, ["a ", "b\n", "é  "])
    actual = (
        remove_repeated_passages(corpus.create_docs_df(spark, docs), window)
        .toArrow()
        .to_pylist()
    )
    assert_same_rows(
        [(r["doc_id"], r["spans"], corpus.split_words(r["text"])) for r in actual],
        [
            (doc.doc_id, flags_to_spans(flags), retained_words)
            for doc, flags, retained_words in flag_repeated_words(docs, window)
        ],
    )


def test_passage_dedup_preserves_line_breaks_in_retained_text(spark):
    docs = [Doc(1, "a b c"), Doc(2, "Title\n\na  b c\nrest\tof it")]
    actual_df = remove_repeated_passages(
        corpus.create_docs_df(spark, docs), window=3
    ).select("doc_id", "text")
    assert_same_rows(actual_df, [(1, "a b c"), (2, "Title\n\n\nrest\tof it")])


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_byte_dedup_matches_brute_force(spark, corpus_dir):
    expected = [
        (
            doc.doc_id,
            len(flags),
            sum(flags),
            len(flags_to_spans(flags)),
            hashlib.sha256(bytes(retained_bytes)).hexdigest(),
        )
        for doc, flags, retained_bytes in flag_repeated_bytes(
            corpus.read(corpus_dir), 50
        )
    ]
    assert_same_rows(jobs.cut_repeated_bytes(spark, corpus_dir), expected)


@pytest.mark.parametrize("length, fan_out", [(1, 99), (9, 5), (21, 99), (50, 3)])
def test_byte_dedup_at_arbitrary_offsets_across_suffix_shards(
    spark, monkeypatch, length, fan_out
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    docs = generate_overlapping_docs(length, ["a", "b", "é", "\x00", " "])
    actual_df = remove_repeated_bytes(
        corpus.create_docs_df(spark, docs), length, suffix_shard_bytes=200
    )
    assert_same_rows(
        actual_df.select("doc_id", "spans", "kept"),
        [
            (doc.doc_id, flags_to_spans(flags), bytes(retained_bytes))
            for doc, flags, retained_bytes in flag_repeated_bytes(docs, length)
        ],
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 20, b"\0" * 9])),
    st.integers(1, 70),
)
def test_suffix_and_lcp_arrays_match_brute_force(parts, limit):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
    prefixes = [b"", *(text[pos : pos + limit] for pos in suffix_array)]
    expected = [
        len(os.path.commonprefix(pair)) for pair in itertools.pairwise(prefixes)
    ]
    assert build_lcp_array(data, suffix_array, limit).tolist() == expected


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_dedup_scans_documents_once(spark, small_dir, remove):
    result_df = remove(spark.read.parquet(f"{small_dir}/documents.parquet"))
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
