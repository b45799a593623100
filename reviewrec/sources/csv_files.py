"""CSV files exchanged with other systems. Columns are resolved by header and ids stay strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
)

from reviewrec.functions.expressions import quoted
from reviewrec.operators.numbering import with_row_numbers
from reviewrec.sources.schemas import SCHEMAS, conform_to_schema, require_columns

Layout = Mapping[str, tuple[str, str]]

# File layouts: header name -> (column name, data type).
REVIEW_LAYOUT: Layout = {
    "reviewerID": ("user_id", "string"),
    "reviewerName": ("user_name", "string"),
    "asin": ("item_id", "string"),
    "overall": ("rating", "double"),
    "summary": ("summary", "string"),
    "reviewText": ("review_text", "string"),
}
REQUIRED_REVIEW_HEADERS = ("reviewerID", "asin", "overall")
ITEM_LAYOUT: Layout = {"asin": ("item_id", "string"), "title": ("title", "string")}
RATING_LAYOUT: Layout = {
    "user": ("user_idx", "int"),
    "item": ("item_idx", "int"),
    "rating": ("rating", "double"),
}
PREDICTION_LAYOUT: Layout = {
    "user": ("user_idx", "int"),
    "item": ("item_idx", "int"),
    "prediction": ("score", "double"),
}
SCORE_LAYOUT: Layout = {
    "user": ("user_id", "string"),
    "item": ("item_id", "string"),
    "confidence": ("score", "double"),
}
LEXICON_LAYOUT: Layout = {
    name: (name, dtype) for name, dtype in SCHEMAS["sentiment_lexicon"].items()
}
FACTOR_KEY = "reviewerID"

# Spark reads a quoted empty field as null unless nullValue is overridden. This sentinel consists
# of Unicode noncharacters; an unquoted empty field is still read as null.
_NULL_SENTINEL = "\uffff\ufffe"


def _read_raw_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read CSV as strings. ``multiline`` allows embedded newlines but makes files unsplittable."""
    return spark.read.csv(
        path,
        header=True,
        multiLine=multiline,
        escape='"',
        enforceSchema=False,
        nullValue=_NULL_SENTINEL,
    )


def _read(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    has_string_columns = any(dtype == "string" for _, dtype in layout.values())
    return conform_to_schema(_read_raw_csv(spark, path, has_string_columns), layout)


def _write(df: DataFrame, path: str, layout: Layout | None = None) -> None:
    if layout:
        df = df.select(
            [col(name).alias(header) for header, (name, _) in layout.items()]
        )
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _file_sort_key() -> Column:
    """Return the file path with a length-prefixed part number, so part files sort numerically."""
    num_digits = length(regexp_extract("_metadata.file_name", r"^part-(\d+)", 1))
    return replace(
        "_metadata.file_path", lit("/part-"), concat(lit("/part-"), num_digits)
    )


def read_reviews(
    spark: SparkSession, path: str, numbers: Sequence[str] = ()
) -> DataFrame:
    """Read review files with a common header, assigning ``review_id`` in file-name order.

    ``numbers`` lists additional numeric columns to keep. For files with differing headers or
    records that need validation, see `sources.deliveries`.
    """
    raw_df = _read_raw_csv(spark, path).select(
        "*",
        _file_sort_key().alias("_file"),
        monotonically_increasing_id().alias("_at"),
    )
    missing_optional = (
        set(REVIEW_LAYOUT) - set(REQUIRED_REVIEW_HEADERS) - set(raw_df.columns)
    )
    raw_df = raw_df.withColumns({header: lit(None) for header in missing_optional})
    layout = {**REVIEW_LAYOUT, **{name: (name, "double") for name in numbers}}
    sort_cols = {"_file": ("_file", "string"), "_at": ("_at", "bigint")}
    numbered_df = with_row_numbers(
        conform_to_schema(raw_df, layout | sort_cols), [], list(sort_cols), "review_id"
    )
    return numbered_df.select("review_id", *[name for name, _ in layout.values()])


def write_reviews(reviews: DataFrame, path: str) -> None:
    """Write reviews sorted by ``review_id``, both across and within files."""
    _write(reviews.orderBy("review_id"), path, REVIEW_LAYOUT)


def read_items(spark: SparkSession, path: str) -> DataFrame:
    """Read product metadata as (item_id, title)."""
    return _read(spark, path, ITEM_LAYOUT)


def write_items(items: DataFrame, path: str) -> None:
    _write(items, path, ITEM_LAYOUT)


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read a sentiment lexicon as (term, kind, polarity, subjectivity, intensity)."""
    return _read(spark, path, LEXICON_LAYOUT)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read integer-encoded ratings as (user_idx, item_idx, rating)."""
    return _read(spark, path, RATING_LAYOUT)


def write_ratings(encoded: DataFrame, path: str) -> None:
    _write(encoded, path, RATING_LAYOUT)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read integer-encoded predictions as (user_idx, item_idx, score)."""
    return _read(spark, path, PREDICTION_LAYOUT)


def write_predictions(predictions: DataFrame, path: str) -> None:
    _write(predictions, path, PREDICTION_LAYOUT)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read predicted ratings as (user_id, item_id, score)."""
    return _read(spark, path, SCORE_LAYOUT)


def write_scores(scores: DataFrame, path: str) -> None:
    _write(scores, path, SCORE_LAYOUT)


def factor_vectors(factors: DataFrame) -> DataFrame:
    """Build (user_id, features) from ``user_id`` and either an array or one column per factor."""
    dtypes = [dtype for name, dtype in factors.dtypes if name != "user_id"]
    features_sql = ", ".join(
        quoted(name) for name in factors.columns if name != "user_id"
    )
    if len(dtypes) != 1 or not dtypes[0].startswith("array"):
        features_sql = f"array({features_sql})"
    return factors.selectExpr(
        "user_id", f"CAST({features_sql} AS array<double>) AS features"
    )


def factor_columns(vectors: DataFrame, num_factors: int) -> DataFrame:
    """Expand ``features`` into columns f0, f1, etc. This is the inverse of `factor_vectors`."""
    return vectors.selectExpr(
        "user_id", *[f"features[{i}] AS f{i}" for i in range(num_factors)]
    )


def read_user_factors(spark: SparkSession, path: str) -> DataFrame:
    """Read user factors as ``user_id`` plus one double column per remaining CSV column."""
    raw_df = _read_raw_csv(spark, path)
    factor_names = [quoted(name) for name in raw_df.columns if name != FACTOR_KEY]
    factor_exprs = [
        f"try_cast({name} AS double) AS f{i}" for i, name in enumerate(factor_names)
    ]
    require_columns(raw_df, {FACTOR_KEY: "string"}, path)
    return raw_df.selectExpr(f"{FACTOR_KEY} AS user_id", *factor_exprs)


def write_user_factors(wide: DataFrame, path: str) -> None:
    factor_names = [quoted(name) for name in wide.columns if name != "user_id"]
    _write(wide.selectExpr(f"user_id AS {FACTOR_KEY}", *factor_names), path)
