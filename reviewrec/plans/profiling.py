"""Jobs that build and incrementally refresh the stored user profiles.

Every version of ``profiles`` is tagged with its fit id and the last delivery log version that it
includes. Each fit writes its basis to a separate directory, so even if a job is interrupted, the
profiles still reference a matching basis and the next run can resume the pending work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, when

from reviewrec.operators import profiles, sentiment
from reviewrec.operators.pca import Axes
from reviewrec.operators.ratings import (
    PAIR,
    distinct_user_ids,
    filter_by_users,
    drop_null_ids,
)
from reviewrec.operators.tfidf import Vocabulary
from reviewrec.plans.text import reviews_with_sentiment
from reviewrec.runtime import materialize_and_count, run_in_parallel, materialize
from reviewrec.sources import deliveries
from reviewrec.sources.store import Output, StoredTable
from reviewrec.sources.tables import Inputs, Tables

_REVIEW_COLUMNS = (*PAIR, "rating", "summary", "review_text")


def _basis_output(output: Output, fit_id: str) -> Output:
    return output.within(f"profile_basis/{fit_id}")


def build_user_profiles(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Average each user's review features into a profile and write it to ``profiles``.

    The vocabulary and PCA loadings are saved under ``profile_basis`` for `refresh_user_profiles`.
    """
    output = Output(spark, output_dir)
    fit_id = uuid.uuid4().hex
    basis, user_profiles = profiles.fit_profiles(
        reviews_with_sentiment(Tables(spark, inputs), "summary")
    )
    profiles_table = output.table("profiles")
    basis_output = _basis_output(output, fit_id)

    def write_with_basis(path: str) -> None:
        run_in_parallel(
            spark,
            lambda: user_profiles.write.parquet(path),
            lambda: basis_output.store("vocabulary", basis.vocabulary.to_table()),
            lambda: basis_output.store("term_loadings", basis.axes.loadings),
        )

    return spark.read.schema(user_profiles.schema).parquet(
        profiles_table.publish(write_with_basis, tag=f"{fit_id}.0")
    )


def _append_new_deliveries(tables: Tables, delivery_log: StoredTable) -> None:
    """Append the valid records from files that are not yet in ``delivery_log``."""
    files = tables.deliveries()
    if delivery_log.latest():
        files = files.join(
            delivery_log.read().select("file_id").distinct(), "file_id", "left_anti"
        )
    records, record_count = materialize_and_count(
        drop_null_ids(deliveries.accepted(deliveries.parse_deliveries(files)))
    )
    if record_count or not delivery_log.latest():
        delivery_log.add(records.select("file_id", *_REVIEW_COLUMNS))


def _recompute_profiles(
    tables: Tables, basis_output: Output, delivered: DataFrame, users: DataFrame
) -> DataFrame:
    """Recompute profiles for ``users`` from existing and delivered reviews with a stored basis."""
    basis = profiles.ProfileBasis(
        Vocabulary.from_table(basis_output.table("vocabulary").read()),
        Axes.from_loadings(basis_output.table("term_loadings").read()),
    )
    reviews = tables.select("reviews", *_REVIEW_COLUMNS).union(
        delivered.select(*_REVIEW_COLUMNS)
    )
    reviews_with_ids = filter_by_users(reviews, users).withColumn(
        "review_id", monotonically_increasing_id()
    )
    scored_reviews = sentiment.review_sentiment(
        materialize(reviews_with_ids), tables.lexicon()
    )
    return profiles.profiles_in(basis, scored_reviews)


def refresh_user_profiles(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored profiles with delivered reviews, without refitting.

    If the output has no ``profiles`` yet, they are built first. Each file's records are appended
    once to ``profiled_deliveries``, and only the affected profiles are recomputed and upserted.
    Returns all profiles with a ``status``: 'unchanged', 'updated', or 'inserted' for a new user.
    """
    tables = Tables(spark, inputs)
    output = Output(spark, output_dir)
    profiles_table = output.table("profiles", ["user_id"])
    delivery_log = output.table("profiled_deliveries")
    if profiles_table.latest() is None:
        build_user_profiles(spark, inputs, output.folder)
    _append_new_deliveries(tables, delivery_log)

    fit_id, last_applied_version = profiles_table.latest().tag.split(".")
    if pending_versions := [
        version
        for version in delivery_log.live_versions()
        if version.number > int(last_applied_version)
    ]:
        affected_users = distinct_user_ids(
            spark.read.parquet(*[version.path for version in pending_versions])
        )
        updated_profiles = _recompute_profiles(
            tables, _basis_output(output, fit_id), delivery_log.read(), affected_users
        )
        profiles_table.add(updated_profiles, f"{fit_id}.{pending_versions[-1].number}")

    existing_users = drop_null_ids(tables.select("reviews", *PAIR)).select(
        "user_id", lit("unchanged")
    )
    origins = existing_users.union(
        delivery_log.read().select("user_id", lit("inserted"))
    ).toDF("user_id", "origin")
    status = when(F.min("origin") == F.max("origin"), F.min("origin")).otherwise(
        "updated"
    )
    return profiles_table.read().join(
        origins.groupBy("user_id").agg(status.alias("status")), "user_id"
    )
