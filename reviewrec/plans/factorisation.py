"""Jobs that train, evaluate and serve the matrix-factorisation model.

All jobs fit on the training set of the 70/30 split. Those that take ``output_dir`` store the fitted
user and item vectors, with their string ids, as ``vectors``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from reviewrec.operators import als, biases, catalogue, metrics, ranking, ratings
from reviewrec.operators.dictionaries import Codes, id_dictionaries
from reviewrec.operators.ratings import PAIR
from reviewrec.plans.ingestion import delivered_reviews
from reviewrec.plans.preparation import export_encoded_ratings
from reviewrec.runtime import run_in_parallel, materialize
from reviewrec.sources import csv_files
from reviewrec.sources.coded_exports import EncodedExport
from reviewrec.sources.store import Output, content_checksum
from reviewrec.sources.tables import Inputs, Tables

SEARCH_RANKS = (10, 20)
SEARCH_REGULARISATIONS = (0.09, 0.18, 0.36)


def split_pairs(tables: Tables) -> ratings.TrainHoldoutSplit:
    """Split the rated pairs into training and holdout sets."""
    return ratings.TrainHoldoutSplit.of(ratings.rated_pairs(tables.ratings()))


def _fit_and_store_model(tables: Tables, output: Output) -> tuple[DataFrame, DataFrame]:
    """Fit and store the model, returning its vectors and the held-out pairs."""
    split = split_pairs(tables)
    return output.store("vectors", als.fit_als(split.train)), split.heldout


def als_factors(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Fit the model and store its user and item vectors for serving without refitting."""
    return _fit_and_store_model(Tables(spark, inputs), Output(spark, output_dir))[0]


def als_holdout_rmse(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the holdout RMSE of the model and of a global-mean baseline."""
    split = split_pairs(Tables(spark, inputs))
    baseline_score = when(
        col("score").isNotNull(), lit(split.train_mean).cast("double")
    )
    return als.predict_ratings(
        als.fit_als(split.train), split.heldout, keep_cold=True
    ).agg(
        lit(split.train_pairs).cast("long").alias("train_pairs"),
        count("*").alias("heldout_pairs"),
        count("score").alias("scored_pairs"),
        metrics.rmse().alias("rmse"),
        metrics.rmse(baseline_score).alias("constant_rmse"),
    )


def als_export_predictions(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Export the held-out predictions as integer-encoded CSV, and decode them for serving.

    Writes ``encoded_predictions``, which holds the CSV files and their dictionaries, and ``scores``
    (returned).
    """
    tables = Tables(spark, inputs)
    output = Output(spark, output_dir)
    (vectors, heldout), codes = run_in_parallel(
        spark,
        lambda: _fit_and_store_model(tables, output),
        lambda: Codes(id_dictionaries(tables.ratings())),
    )
    table = output.table("encoded_predictions")
    predictions = als.predict_ratings(vectors, heldout)
    export = EncodedExport.publish(
        table, codes, csv_files.write_predictions, predictions
    )
    decoded = codes.decode(csv_files.read_predictions(spark, export.files))
    scores = metrics.label_predictions(heldout, decoded)
    return output.store(
        "scores", scores.select(*PAIR, "user_idx", "item_idx", "rating", "score")
    )


def train_from_export(
    spark: SparkSession, export_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the model using only the output of `export_encoded_ratings` in ``export_dir``.

    Writes ``vectors``, the held-out ``scores`` for serving, their ``holdout_error``, and
    ``training_records`` (returned). The latter lists every record with its ``status``: 'unrated',
    'train', 'warm' if it is held out and can be scored, or 'cold' otherwise.
    """
    output = Output(spark, output_dir)
    export = EncodedExport.open(Output(spark, export_dir).table("encoded_ratings"))
    records = Codes(export.dictionaries).decode(
        csv_files.read_ratings(spark, export.files)
    )
    split_label = when(col("rating").isNull(), "unrated").when(
        ratings.is_train_pair(), "train"
    )
    records = materialize(records.withColumn("use", split_label))
    training_set = als.TrainingSet(records.filter("use = 'train'"), export.dictionaries)
    vectors = output.store("vectors", training_set.fit())

    scored = als.predict_ratings(vectors, records, keep_cold=True).selectExpr(
        *["user_idx", "item_idx", *PAIR, "rating"],
        "coalesce(use, if(score IS NULL, 'cold', 'warm')) AS status",
        "if(rating IS NULL, NULL, score) AS score",
    )
    scored = output.store("training_records", scored)
    warm_records = scored.filter("status = 'warm'")
    run_in_parallel(
        spark,
        lambda: output.store("scores", warm_records.select(*PAIR, "score")),
        lambda: output.store("holdout_error", metrics.holdout_rmse(warm_records)),
    )
    return scored


def als_train_from_export(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Train and evaluate the model from the exported ratings alone, reporting each record's status.

    Without ``export_dir``, the ratings are first exported to the output. See `train_from_export`.
    """
    output = Output(spark, output_dir)
    if export_dir is None:
        export_encoded_ratings(spark, inputs, output.folder)
    return train_from_export(spark, export_dir or output.folder, output.folder)


def recommend_by_als(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Train the model and rank all held-out items of each requesting user by predicted score."""
    tables = Tables(spark, inputs)
    vectors, heldout = _fit_and_store_model(tables, Output(spark, output_dir))
    scores = als.predict_ratings(
        vectors, ratings.filter_by_users(heldout, tables.requesters())
    )
    return ranking.rank_scores(scores).select(*PAIR, "confidence", "rank")


def als_catalogue_top_items(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Find every user's top 30 unseen items in the whole catalogue; writes ``catalogue_lists``."""
    tables = Tables(spark, inputs)
    output = Output(spark, output_dir)
    vectors, _ = _fit_and_store_model(tables, output)
    return output.store(
        "catalogue_lists", catalogue.catalogue_top_items(vectors, tables.ratings())
    )


def als_refresh_stored_scores(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Rescore the stored pairs with a new model, keeping the old score for cold-start pairs.

    Copies the stored scores, one row per pair, to ``refreshed_scores`` and upserts into that table.
    The copy is rebuilt only if the stored scores have changed, so an interrupted rerun does not
    revert an earlier refresh.
    """
    tables = Tables(spark, inputs)
    output = Output(spark, output_dir)
    (vectors, _), checksum = run_in_parallel(
        spark,
        lambda: _fit_and_store_model(tables, output),
        lambda: content_checksum(tables.scores()),
    )
    old_scores = (
        ratings.drop_null_ids(tables.scores())
        .groupBy(PAIR)
        .agg(avg("score").alias("old_score"))
    )
    table = output.table("refreshed_scores", PAIR)
    current = table.reuse_or_build(
        lambda: old_scores.withColumns(
            {"refreshed": lit(False), "score": col("old_score")}
        ),
        checksum,
    )
    rescored = als.predict_ratings(vectors, current.drop("score"), keep_cold=True)
    updates = {
        "refreshed": col("score").isNotNull(),
        "score": coalesce("score", "old_score"),
    }
    table.add(
        rescored.filter("refreshed OR score IS NOT NULL").withColumns(updates), checksum
    )
    return table.read()


def als_fold_in_users(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Compute vectors for newly delivered users from the fixed item vectors, without retraining.

    The new vectors are appended to ``vectors`` and returned.
    """
    tables = Tables(spark, inputs)
    output = Output(spark, output_dir)
    (vectors, _), delivered = run_in_parallel(
        spark,
        lambda: _fit_and_store_model(tables, output),
        lambda: materialize(ratings.rated_pairs(delivered_reviews(tables))),
    )
    table = output.table("vectors")
    table.add(als.fold_in_users(vectors, delivered))
    return table.last_added().select(col("id").alias("user_id"), "pairs", "factors")


def als_parameter_search(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    ranks: Sequence[int] = SEARCH_RANKS,
    regularisations: Sequence[float] = SEARCH_REGULARISATIONS,
) -> DataFrame:
    """Grid-search rank and regularisation by holdout RMSE, and store the best model's vectors."""
    split = split_pairs(Tables(spark, inputs))
    training_set = als.TrainingSet(split.train)
    pairs = ranking.union_with_source({"train": split.train, "heldout": split.heldout})

    def get_split_score(split_name: str) -> Column:
        return when(col("source") == split_name, col("score"))

    def run_trial(rank: int, regularisation: float) -> tuple[Row, DataFrame]:
        settings = als.AlsSettings(rank=rank, regularisation=regularisation)
        vectors = materialize(training_set.fit(settings))
        trial_metrics = als.predict_ratings(vectors, pairs).agg(
            lit(rank).alias("rank"),
            lit(float(regularisation)).alias("regularisation"),
            count(get_split_score("heldout")).alias("scored_pairs"),
            metrics.rmse(get_split_score("train")).alias("train_rmse"),
            metrics.rmse(get_split_score("heldout")).alias("heldout_rmse"),
        )
        return trial_metrics.first(), vectors

    grid = [partial(run_trial, *params) for params in product(ranks, regularisations)]
    trials = dict(run_in_parallel(spark, *grid))
    best = min(
        trials, key=lambda row: (row.heldout_rmse or 0.0, row.rank, -row.regularisation)
    )
    Output(spark, output_dir).store("vectors", trials[best])
    return spark.createDataFrame(
        [(*trial_metrics, trial_metrics == best) for trial_metrics in trials],
        "rank int, regularisation double, scored_pairs bigint, train_rmse double, "
        "heldout_rmse double, best boolean",
    )


def rating_bias_baseline(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit user and item rating biases, as a fallback where factors are missing."""
    return biases.fit_rating_baselines(
        ratings.rated_pairs(Tables(spark, inputs).ratings())
    )
