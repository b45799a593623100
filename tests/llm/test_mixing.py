"""Test source mixing targets against a reference allocation, and check rounding guarantees."""

from collections import Counter, defaultdict

import pytest

from reviewrec.llm import jobs, mixing
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import Doc


def compute_source_targets(docs):
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(corpus.split_words(doc.text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget = sizes.total() - sum(capped_targets.values())
        targets = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        sources_over_cap = [
            source for source, target in targets.items() if target > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return sizes, {**targets, **capped_targets}
        for source in sources_over_cap:
            capped_targets[source] = 3.0 * sizes[source]
            del weights[source]


def weights(spark, **source_weights):
    return spark.createDataFrame(
        list(source_weights.items()), "source string, weight int"
    )


def test_source_totals_are_within_half_a_document_of_targets(spark, corpus_dir):
    docs = corpus.read(corpus_dir)
    sizes, targets = compute_source_targets(docs)
    plan_rows = jobs.mix_sources(spark, corpus_dir).collect()
    assert_same_rows(
        [(row.doc_id, row.size, row.source_size, row.target) for row in plan_rows],
        [
            (doc_id, len(corpus.split_words(text)), sizes[source], targets[source])
            for doc_id, text, _, source in docs
        ],
    )
    sampled_sizes = Counter()
    doc_sizes = defaultdict(Counter)
    for row in plan_rows:
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1
        sampled_sizes[row.source] += row.taken
        doc_sizes[row.source][row.doc_id] += row.size
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(doc_sizes[source].values()) / 2 + 1e-6
        )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"a": 1, "b": 10, "c": 89, "empty": 0, "unlisted": 20}
    docs_df = corpus.create_docs_df(
        spark, [Doc(0, "w " * n, source=source) for source, n in sizes.items()]
    )
    plan_df = mixing.plan_mix(docs_df, weights(spark, a=10, b=1, c=1, empty=4))
    expected = [("a", 3.0, 3), ("b", 30.0, 3), ("c", 87.0, 1), ("empty", 0.0, 0)]
    assert_same_rows(
        plan_df.select("source", "target", "copies"), [*expected, ("unlisted", 0.0, 0)]
    )


def test_deep_tree_rounding_is_accurate_unbiased_and_deterministic(spark):
    docs_df = corpus.create_docs_df(
        spark, [Doc(i, "w " * (1, 5, 40)[i % 3]) for i in range(6000)]
    )

    def collect_plan(df, seed):
        plan_df = mixing.plan_mix(
            df, weights(spark, web=1), share=1.3, seed=seed, fan_in=8
        )
        return (
            plan_df.select("doc_id", "size", "copies")
            .toPandas()
            .set_index("doc_id")
            .sort_index()
        )

    plan = collect_plan(docs_df, seed=0)
    assert abs(plan["size"] @ plan["copies"] - 1.3 * plan["size"].sum()) <= 20
    assert plan.groupby("size")["copies"].mean().tolist() == pytest.approx(
        [1.3] * 3, abs=0.04
    )
    assert plan.equals(collect_plan(docs_df.repartition(7), seed=0))
    assert not plan.equals(collect_plan(docs_df, seed=1))


def test_apply_mix_replicates_rows_and_preserves_schema(spark):
    docs_df = corpus.create_docs_df(spark, corpus.make_edge_case_docs())
    plan_df = jobs.plan_source_mix(docs_df)
    mixed_df = mixing.apply_mix(docs_df, plan_df)
    assert mixed_df.dtypes == docs_df.dtypes
    expected = [
        (row.doc_id, row.source) for row in plan_df.collect() for _ in range(row.copies)
    ]
    assert_same_rows(mixed_df.select("doc_id", "source"), expected)
