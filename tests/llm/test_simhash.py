"""Test SimHash grouping and the Hamming join against brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from reviewrec.llm import hamming, jobs, simhash
from tests.comparison import assert_same_rows
from tests.llm import corpus


def compute_simhash(text):
    words = corpus.split_words(corpus.ascii_lower(text))
    shingles = [words[pos : pos + 3] for pos in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def group_fingerprinted_docs(docs):
    """Return near-duplicate groups as lists of (document, fingerprint) pairs."""
    groups = []
    for doc in docs:
        fingerprint = compute_simhash(doc.text)
        matching_groups = [
            g
            for g in groups
            if any((fingerprint ^ other).bit_count() <= 2 for _, other in g)
        ]
        groups = [g for g in groups if g not in matching_groups] + [
            sum(matching_groups, [(doc, fingerprint)])
        ]
    return groups


def find_pairs_within_distance(fingerprints, max_distance):
    fingerprints = np.sort(fingerprints)
    for i, left in enumerate(fingerprints):
        candidates = fingerprints[i + 1 :]
        for right in candidates[
            np.bitwise_count((candidates ^ left).view(np.uint64)) <= max_distance
        ]:
            yield int(left), int(right)


def run_hamming_links(spark, fingerprints, *args):
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": fingerprints})
    ).repartition(4)
    return hamming.find_hamming_pairs(fingerprints_df, *args)


def test_groups_match_brute_force(spark, corpus_dir):
    expected = [
        (
            doc.doc_id,
            f"{fingerprint:016x}",
            min((d for d, _ in group), key=corpus.rank_of).doc_id,
        )
        for group in group_fingerprinted_docs(corpus.read(corpus_dir))
        for doc, fingerprint in group
    ]
    assert_same_rows(jobs.group_near_duplicates(spark, corpus_dir), expected)


def test_dedup_keeps_one_row_per_group(spark):
    docs = corpus.make_edge_case_docs()
    expected = [
        min((d for d, _ in group), key=corpus.rank_of)
        for group in group_fingerprinted_docs(docs)
    ]
    deduplicated_df = simhash.drop_near_duplicates(corpus.create_docs_df(spark, docs))
    assert_same_rows(deduplicated_df, corpus.to_arrow_table(expected))


@pytest.mark.parametrize(
    "distance, parts", [(0, None), (2, None), (2, 2), (3, None), (3, 5)]
)
def test_hamming_join_handles_chains_and_skewed_buckets(spark, distance, parts):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(50)] + [
        rng.getrandbits(40) for _ in range(1500)
    ]
    for _ in range(1500):
        flip_mask = 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        fingerprints.append(rng.choice(fingerprints[-200:]) ^ flip_mask)
    fingerprints = np.unique(np.array(fingerprints, np.uint64)).view(np.int64)
    assert_same_rows(
        run_hamming_links(spark, fingerprints, distance, parts),
        list(find_pairs_within_distance(fingerprints, distance)),
    )


def test_hamming_join_handles_dense_cluster(spark, monkeypatch):
    # A low probe cost makes the cluster centre probe all candidates instead of scanning buckets.
    monkeypatch.setattr(hamming, "PROBE_COST", 0.01)
    varying_bits = [1 << bit for bit in range(3, 64, 6)]
    subsets = (
        c for size in range(6) for c in itertools.combinations(varying_bits, size)
    )
    fingerprints = np.array([sum(bits) for bits in subsets], np.uint64).view(np.int64)
    assert_same_rows(
        run_hamming_links(spark, fingerprints, 2),
        list(find_pairs_within_distance(fingerprints, 2)),
    )


def test_threshold_allocation_is_valid_and_minimizes_cost():
    costs = np.random.default_rng(0).random((40, 4, 5)).cumsum(axis=2)
    thresholds, min_costs = hamming.allocate_thresholds(costs)
    valid_allocations = [
        t for t in itertools.product(range(-1, 4), repeat=4) if sum(t) == 3 - 4 + 1
    ]
    for row, allocation, cost in zip(costs, thresholds, min_costs):
        allocation_costs = {
            t: row[range(4), np.add(t, 1)].sum() for t in valid_allocations
        }
        assert (
            allocation_costs[tuple(allocation)]
            == min(allocation_costs.values())
            == pytest.approx(cost)
        )


def test_correlated_bits_are_grouped_together():
    group_ids = np.arange(64) % 4
    groups = hamming.group_bits(np.where(group_ids[:, None] == group_ids, -0.8, 0.1), 4)
    assert sorted(groups) == [list(range(first_bit, 64, 4)) for first_bit in range(4)]
