"""Pipeline that turns raw documents into token files for language-model training.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns, regardless of their names. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewrec.llm import decontamination, jobs, language_id, mixing, simhash
from reviewrec.runtime import checkpoint_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language labelled in the corpus."""
    return language_id.filter_by_language_confidence(docs, jobs.fit_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null text are kept."""
    return decontamination.drop_contaminated(docs, jobs.read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated rows keep their id."""
    return mixing.apply_mix(docs, jobs.plan_source_mix(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files and return (doc_id, start, n_tokens, ids_crc32) per input row."""
    return jobs.export_tokens(docs, output_dir)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_overlaps),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, saving each as Parquet in the shared checkpoint directory.

    Token files are written to ``output_dir``. If it is omitted, they are deleted when the
    application exits.
    """
    docs = jobs.read_documents(spark, sf_dir)
    previous_checkpoint = None
    for name, stage in STAGES:
        options = {"output_dir": output_dir} if stage is write_tokens else {}
        docs, checkpoint = checkpoint_to_parquet(
            stage(spark, docs, sf_dir, **options), name
        )
        if previous_checkpoint:
            previous_checkpoint.remove()
        previous_checkpoint = checkpoint
    return docs
