"""Jobs that ingest delivered review files and incrementally update stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from reviewrec.operators import dictionaries, tfidf
from reviewrec.operators.ratings import PAIR, drop_null_ids
from reviewrec.runtime import materialize_and_count, run_in_parallel, materialize
from reviewrec.sources import deliveries
from reviewrec.sources.store import Output
from reviewrec.sources.tables import Inputs, Tables

_TOTAL_COLUMNS = ("rating_sum", "rating_count", "delivered_count")


def delivered_reviews(tables: Tables) -> DataFrame:
    """Return the accepted records from all deliveries."""
    return deliveries.accepted(deliveries.parse_deliveries(tables.deliveries()))


def ingest_folder(spark: SparkSession, folder: str, output: Output) -> DataFrame:
    """Load a folder of delivered files into the tables ``delivered_reviews`` and ``quarantine``."""
    parsed = materialize(
        deliveries.parse_deliveries(deliveries.read_delivery_files(spark, folder))
    )
    accepted, _ = run_in_parallel(
        spark,
        lambda: output.store("delivered_reviews", deliveries.accepted(parsed)),
        lambda: output.store("quarantine", deliveries.rejected(parsed)),
    )
    return accepted


def ingest_review_files(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Load delivered CSV files into one typed table, quarantining invalid records with a reason.

    Writes the files to ``landing``, then ``delivered_reviews`` (returned) and ``quarantine``.
    """
    files = Tables(spark, inputs).deliveries()
    output = Output(spark, output_dir)
    folder = output.export("landing", deliveries.write_delivery_files, files)
    return ingest_folder(spark, folder, output)


def _rating_totals(reviews: DataFrame, delivered: bool) -> DataFrame:
    """Aggregate rating sums and counts per pair; unlike means, they can be merged incrementally."""
    return (
        drop_null_ids(reviews.filter(col("rating").isNotNull()))
        .groupBy(PAIR)
        .agg(F.sum("rating"), F.count("*"), count_if(lit(delivered)))
        .toDF(*PAIR, *_TOTAL_COLUMNS)
    )


def merge_delivered_ratings(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Merge newly delivered ratings into the stored pair ratings, exactly once per file.

    The first run initialises ``pair_totals`` from the reviews. Each merge writes a manifest of all
    merged files under a new tag, then upserts the changed pairs with that tag. Only the manifest
    referenced by the latest table version is read, so a failure between the two writes neither
    loses nor duplicates data.
    """
    tables = Tables(spark, inputs)
    output = Output(spark, output_dir)
    totals = output.table("pair_totals", PAIR)
    if totals.latest() is None:
        totals.replace(_rating_totals(tables.ratings(), delivered=False))

    files = tables.deliveries()
    manifest_dir = f"{output.folder}/merged_files"
    last_tag = totals.latest().tag
    merged_files = (
        spark.read.parquet(f"{manifest_dir}/{last_tag}")
        if last_tag
        else files.select("file_id").limit(0)
    )
    new_files, count = materialize_and_count(
        files.join(merged_files, "file_id", "left_anti")
    )
    if count:
        records = deliveries.accepted(deliveries.parse_deliveries(new_files))
        new_totals = materialize(_rating_totals(records, delivered=True))
        combined = (
            totals.read().join(new_totals, PAIR, "left_semi").unionByName(new_totals)
        )
        tag = uuid.uuid4().hex
        merged_files.union(new_files.select("file_id")).write.parquet(
            f"{manifest_dir}/{tag}"
        )
        totals.add(
            combined.groupBy(PAIR).agg(
                *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
            ),
            tag,
        )

    status = (
        when(col("delivered_count") == 0, "unchanged")
        .when(col("delivered_count") == col("rating_count"), "inserted")
        .otherwise("updated")
    )
    rating = (col("rating_sum") / col("rating_count")).alias("rating")
    return totals.read().select(*PAIR, rating, "rating_count", status.alias("status"))


def extend_id_dictionaries(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Assign indices to newly delivered users and items, preserving those used by trained models.

    The first run initialises ``dictionaries`` from the reviews; every run appends any missing ids.
    """
    tables = Tables(spark, inputs)
    table = Output(spark, output_dir).table("dictionaries")
    if table.latest() is None:
        table.replace(dictionaries.id_dictionaries(tables.select("reviews", *PAIR)))
    delivered = materialize(delivered_reviews(tables).select(PAIR))
    entries, count = materialize_and_count(
        dictionaries.new_entries(table.read(), delivered)
    )
    if count:
        table.add(entries)
    return table.read_with_origin("added")


def tfidf_delivered_reviews(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Compute TF-IDF weights for delivered review summaries using the existing reviews' vocabulary.

    Writes ``vocabulary``. Out-of-vocabulary terms are dropped, so each delivered record is weighted
    independently.
    """
    tables = Tables(spark, inputs)
    output = Output(spark, output_dir)
    fitted = tfidf.fit_vocabulary(tables.texts("summary"), "summary")
    vocabulary = tfidf.Vocabulary.from_table(
        output.store("vocabulary", fitted.to_table())
    )
    key_columns = ["file_id", "record_no"]
    summaries = delivered_reviews(tables).select(*key_columns, "summary")
    return tfidf.term_weights(summaries, "summary", vocabulary, key_columns)
