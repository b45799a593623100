"""Test the language classifier on held-out text."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, explode, expr, split

from reviewrec.llm import jobs, language_id
from reviewrec.llm.softmax import Ftrl, SparseRows, fit_temperature, log_softmax
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import Doc


def test_every_row_gets_known_language_or_undetermined(spark, corpus_dir):
    docs = corpus.read(corpus_dir)
    predictions = jobs.identify_languages(spark, corpus_dir).collect()
    assert_same_rows(
        [(row.doc_id, row.held_out, row.lang_pred != "und") for row in predictions],
        [
            (
                d.doc_id,
                corpus.is_in_holdout_fold(d, 4),
                any(map(str.isalpha, d.text or "")),
            )
            for d in docs
        ],
    )
    assert {row.lang_pred for row in predictions} <= {
        "und",
        *(d.lang for d in docs if d.lang),
    }
    assert all(
        0 <= r.score <= 1 and (r.score == 0) == (r.lang_pred == "und")
        for r in predictions
    )


def test_held_out_accuracy_and_calibration(spark, medium_dir):
    docs_df = jobs.read_documents(spark, medium_dir)
    model = jobs.fit_languages(docs_df)
    holdout_df = docs_df.filter(jobs.held_out(jobs.LANGUAGE_FOLDS))

    def compute_accuracy_and_confidence(df):
        predictions_df = df.select("lang", model.predict().alias("p")).filter(
            "p.lang != 'und'"
        )
        return predictions_df.agg(
            expr("avg(int(lang = p.lang))"), avg("p.score")
        ).first()

    assert compute_accuracy_and_confidence(holdout_df)[0] >= 0.98
    words_df = holdout_df.select("lang", explode(split("text", " ")).alias("text"))
    accuracy, confidence = compute_accuracy_and_confidence(
        words_df.filter("length(text) >= 6")
    )
    assert accuracy > 0.8 and confidence == pytest.approx(accuracy, abs=0.06)


def test_model_is_independent_of_held_out_rows_and_partitioning(spark):
    docs = corpus.make_edge_case_docs()
    perturbed_docs = [
        d._replace(lang="xx", text="zz") if corpus.is_in_holdout_fold(d, 4) else d
        for d in docs
    ]
    model = jobs.fit_languages(corpus.create_docs_df(spark, docs))
    perturbed_model = jobs.fit_languages(
        corpus.create_docs_df(spark, perturbed_docs[::-1]).repartition(5)
    )
    assert model.languages == perturbed_model.languages == ("en", "fr", "ru")
    assert (
        np.array_equal(model.weights, perturbed_model.weights)
        and model.temperature == perturbed_model.temperature
    )


def test_small_sample_includes_rare_language(spark):
    docs = [Doc(i, corpus.generate_text(i, 30)) for i in range(200)]
    docs.append(Doc(0, corpus.generate_text(0, 90, "ru"), "ru"))
    model = language_id.fit_language_model(
        corpus.create_docs_df(spark, docs), sample_rows=6
    )
    unseen_df = corpus.create_docs_df(
        spark, [Doc(1, corpus.generate_text("new", 20, "ru")), Doc(2, "... 42")]
    )
    assert_same_rows(
        unseen_df.select("doc_id", model.predict().lang), [(1, "ru"), (2, "und")]
    )
    assert_same_rows(
        language_id.filter_by_language_confidence(unseen_df, model).select("doc_id"),
        [(1,)],
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = corpus.create_docs_df(spark, [Doc(1, "some words", None)])
    prediction = language_id.fit_language_model(docs_df).predict()
    assert_same_rows(docs_df.select(prediction.lang, prediction.score), [("und", 0.0)])


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 3, 600)
    columns = np.column_stack([labels, rng.integers(3, 200, 600)]).ravel()
    features = SparseRows(columns, np.ones(1200), 2 * np.arange(601))
    weights = Ftrl(l1=2.0).fit(features, labels, np.arange(600), (3, 200))
    assert np.array_equal(features.times(weights).argmax(axis=1), labels)
    assert not weights[:, 3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.normal(size=(5000, 3))
    labels = np.array([rng.choice(3, p=p) for p in np.exp(log_softmax(logits))])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
