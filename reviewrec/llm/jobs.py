"""Jobs that run each corpus operator with production settings on a folder of Parquet tables.

Each job returns one narrow row per document or page, with digests in place of texts and token ids,
so that runs can be stored and compared. Call the operators directly to get the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    struct,
    trim,
)

from reviewrec.llm import language_id, mixing, token_files
from reviewrec.llm.context_tree import score_with_context_tree
from reviewrec.llm.decontamination import find_contamination
from reviewrec.llm.documents import doc_id
from reviewrec.llm.quality import evaluate_quality
from reviewrec.llm.repeated_bytes import remove_repeated_bytes
from reviewrec.llm.repeated_passages import remove_repeated_passages
from reviewrec.llm.simhash import find_near_duplicate_groups
from reviewrec.llm.unigram import score_with_unigrams
from reviewrec.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from reviewrec.llm.vocabularies import (
    SentencePieceVocabulary,
    TiktokenVocabulary,
    resolve_vocabulary_path,
)
from reviewrec.runtime import spread
from reviewrec.sources.store import Output

HELD_OUT_FOLD = 2
SCORING_FOLDS = 7
LANGUAGE_FOLDS = 4
SOURCE_WEIGHTS = (5, 2, 1)
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SITE_RULES = (
    SiteRule(ALLOW, "com"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)

# At or above this size, Spark's file splits already use every core.
_REPARTITION_BYTES_PER_CORE = 4 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return spread(docs, "doc_id", _REPARTITION_BYTES_PER_CORE)


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold held out from training; never null."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(HELD_OUT_FOLD)


def fit_languages(docs: DataFrame) -> language_id.LanguageModel:
    return language_id.fit_language_model(docs.filter(~held_out(LANGUAGE_FOLDS)))


def plan_source_mix(docs: DataFrame) -> DataFrame:
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Export the token files as ``tokens``, read them back and return a checksum per document."""
    spark = docs.sparkSession
    tokenizer_path = resolve_vocabulary_path(TRAINING_TOKENIZER, tokenizer_dir)

    def write(df: DataFrame, path: str) -> None:
        token_files.write_token_files(df, path, tokenizer_path, END_ID, word_wise=True)

    export_path = Output(spark, output_dir).export("tokens", write, docs)
    return token_files.read_documents(spark, export_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with context-tree weighting and a unigram baseline."""
    docs = read_documents(spark, folder)
    is_train = ~held_out(SCORING_FOLDS)
    join_key = struct("doc_id", "text_hash").alias("row")
    model_scores = score_with_context_tree(docs, is_train).select(
        join_key, "score", "n_bytes", "bits_per_byte"
    )
    baseline_scores = score_with_unigrams(docs, is_train).withColumnRenamed(
        "score", "base_score"
    )
    return (
        baseline_scores.select("*", join_key)
        .join(model_scores.dropDuplicates(["row"]), "row")
        .select(
            "doc_id",
            held_out(SCORING_FOLDS).alias("held_out"),
            *["n_tokens", "n_known", "train_tokens", "base_score"],
            *["score", "n_bytes", "bits_per_byte"],
        )
    )


def tokenize_documents(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all texts as token ids to Arrow stream files and read them back for verification."""
    return export_tokens(read_documents(spark, folder), output_dir, tokenizer_dir)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups = find_near_duplicate_groups(read_documents(spark, folder))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, folder)
    return docs.select(
        doc_id(), fit_languages(docs).predict().alias("prediction")
    ).select(
        "doc_id",
        held_out(LANGUAGE_FOLDS).alias("held_out"),
        col("prediction.lang").alias("lang_pred"),
        "prediction.score",
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with source weights 5, 2, 1."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = plan_source_mix(read_documents(spark, folder))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def rate_quality(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Flag which texts to keep based on length, repetition and per-language tokenization checks."""
    vocabularies = [
        SentencePieceVocabulary(
            resolve_vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
        ),
        TiktokenVocabulary(
            resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
        ),
    ]
    return evaluate_quality(read_documents(spark, folder), vocabularies).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        *["base_failed", "kept", "script"],
        array_min("chars_per_token").alias("chars_per_token"),
        array_max("fallback_share").alias("fallback_share"),
        array_min("token_entropy").alias("token_entropy"),
        array_join("outside", ",").alias("outside"),
    )


def flag_benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents sharing a 13-word window with a benchmark item, allowing two substitutions."""
    contamination = find_contamination(
        read_documents(spark, folder), read_benchmark(spark, folder)
    )
    return contamination.select(
        "doc_id", "contaminated", "n_words", "n_matched_words", "item_id"
    )


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all but the first occurrence of every passage of 20 words or more."""
    single_spaced = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(read_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def cut_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every span of 50 bytes or more that also occurs in an earlier document."""
    return remove_repeated_bytes(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to junk URL patterns."""
    return classify_urls(spark.read.parquet(f"{folder}/pages.parquet"), SITE_RULES)


JOBS = (
    filter_urls,
    identify_languages,
    rate_quality,
    score_documents,
    group_near_duplicates,
    cut_repeated_passages,
    cut_repeated_bytes,
    flag_benchmark_overlaps,
    mix_sources,
    tokenize_documents,
)
