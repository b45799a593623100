"""Test context-tree weighting (CTW) against exact fractions, and the unigram baseline."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from reviewrec.llm import jobs
from reviewrec.llm.context_tree import score_with_context_tree
from reviewrec.runtime import BROADCAST_SETTING
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import Doc


def get_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, context bytes with most recent first, bit) per bit."""
    data = b"\xff" * depth + corpus.ascii_lower(text).encode() + b"\xff"
    for byte_pos in range(depth, len(data)):
        bits = f"{data[byte_pos]:08b}"
        for bit_pos, bit in enumerate(bits):
            yield bits[:bit_pos], data[byte_pos - depth : byte_pos][::-1], bit


def weighted_probability(events):
    """Return the exact CTW probability of a sequence of (context, bit) events."""
    kt_estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    if not events or not events[0][0]:
        return kt_estimate
    child_probs = (
        weighted_probability(
            [(context[1:], bit) for context, bit in events if context[0] == byte]
        )
        for byte in {context[0] for context, _ in events}
    )
    return (kt_estimate + math.prod(child_probs)) / 2


def log_probability(text, training_events, depth):
    total = 0.0
    for prefix, context, bit in get_bit_contexts(text, depth):
        events = [(c, b) for p, c, b in training_events if p == prefix]
        joint_prob = weighted_probability([*events, (context, bit)])
        total += math.log10(joint_prob / weighted_probability(events))
    return total


@pytest.mark.parametrize("depth, broadcast_bytes", [(2, 10**6), (4, 300), (6, 0)])
def test_scores_are_ratios_of_weighted_probabilities(
    spark, settings, depth, broadcast_bytes
):
    settings({BROADCAST_SETTING: str(broadcast_bytes)})
    texts = [
        "abracadabra abracadabra",
        "A cab, a bra",
        "",
        "bébé cadabra",
        "ABRA 😀 cad",
        None,
    ]
    docs = [Doc(i, text) for i, text in enumerate(texts)]
    training_events = [
        event for text in texts[:4] for event in get_bit_contexts(text, depth)
    ]
    scores_df = score_with_context_tree(
        corpus.create_docs_df(spark, docs), col("doc_id") < 4, depth
    )
    expected = [
        (d.doc_id, log_probability(d.text, training_events, depth)) for d in docs
    ]
    assert_same_rows(scores_df.select("doc_id", "score"), expected)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores_df = score_with_context_tree(
        corpus.create_docs_df(spark, [Doc(1, "héllo")]), lit(False)
    )
    assert_same_rows(scores_df.select("n_bytes", "bits_per_byte"), [(6, 8.0)])


def test_unigram_baseline_matches_reference(spark, settings, corpus_dir):
    settings({BROADCAST_SETTING: "20000"})
    docs = corpus.read(corpus_dir)
    tokenized_docs = [
        [*corpus.split_words(corpus.ascii_lower(doc.text)), None] for doc in docs
    ]
    counts = Counter(
        t
        for d, tokens in zip(docs, tokenized_docs)
        if not corpus.is_in_holdout_fold(d, 7)
        for t in tokens
    )
    total = counts.total()
    expected = [
        (
            *(
                doc.doc_id,
                corpus.is_in_holdout_fold(doc, 7),
                len(tokens),
                sum(t in counts for t in tokens),
            ),
            *(
                total,
                sum(
                    math.log10((counts[t] + 1) / (total + len(counts) + 1))
                    for t in tokens
                ),
            ),
        )
        for doc, tokens in zip(docs, tokenized_docs)
    ]
    actual = jobs.score_documents(spark, corpus_dir).toArrow()
    assert_same_rows(actual.select(range(6)), expected)
    assert all(-math.inf < score < 0 for score in actual["score"].to_pylist())


def test_unseen_text_has_lower_bits_per_byte_than_reversed_text(spark):
    unseen_text = corpus.generate_text("fresh", 200)
    docs = [Doc(i, corpus.generate_text(i, 200)) for i in range(20)]
    docs += [Doc(98, unseen_text), Doc(99, unseen_text[::-1])]
    scores_df = score_with_context_tree(
        corpus.create_docs_df(spark, docs), col("doc_id") < 20
    )
    bits_per_byte = dict(scores_df.select("doc_id", "bits_per_byte").collect())
    assert bits_per_byte[98] < 2 and bits_per_byte[99] > 6
