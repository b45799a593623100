"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from reviewrec.functions.expressions import quoted

SOURCE_SCHEMAS: dict[str, dict[str, str]] = {
    "reviews": {
        "review_id": "bigint",
        "user_id": "string",
        "user_name": "string",
        "item_id": "string",
        "rating": "double",
        "summary": "string",
        "review_text": "string",
        "helpful_votes": "int",
        "total_votes": "int",
        "reviewed_at": "timestamp",
    },
    "review_files": {
        "file_id": "bigint",
        "delivered_at": "timestamp",
        "csv_text": "string",
    },
    "product_metadata": {"item_id": "string", "title": "string"},
    "sentiment_lexicon": {
        "term": "string",
        "kind": "string",
        "polarity": "double",
        "subjectivity": "double",
        "intensity": "double",
    },
    "stored_scores": {"user_id": "string", "item_id": "string", "score": "double"},
    "stored_factors": {"user_id": "string"},
    "recommendation_requests": {
        "request_id": "bigint",
        "user_id": "string",
        "requested_at": "timestamp",
    },
}

# Job outputs that other jobs can read as inputs to avoid recomputing them.
PRECOMPUTED_SCHEMAS: dict[str, dict[str, str]] = {
    "profiles": {
        "user_id": "string",
        "components": "array<double>",
        "rating": "double",
        "polarity": "double",
        "subjectivity": "double",
    },
    "factor_neighbours": {
        "user_id": "string",
        "rank": "int",
        "neighbour_id": "string",
        "similarity": "double",
    },
}

SCHEMAS = SOURCE_SCHEMAS | PRECOMPUTED_SCHEMAS

# Types accepted for each declared type. Ids must be strings, or leading zeros are already lost.
_COMPATIBLE_TYPES = {
    "array<double>": ArrayType,
    "bigint": IntegralType,
    "int": IntegralType,
    "double": NumericType,
    "string": StringType,
    "timestamp": (TimestampType, TimestampNTZType),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def declared_columns(table: str, *names: str) -> dict[str, str]:
    """Return the declared types of the named columns of ``table`` (all columns by default)."""
    return {name: SCHEMAS[table][name] for name in names or SCHEMAS[table]}


def require_columns(df: DataFrame, columns: Mapping[str, str], label: str) -> None:
    """Validate ``df``, raising a single `SchemaError` for all missing or incompatible columns."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for name, declared_type in columns.items():
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif not isinstance(actual_types[name], _COMPATIBLE_TYPES[declared_type]):
            errors.append(
                f"{name} is {actual_types[name].simpleString()}, expected {declared_type}"
            )
    if errors:
        raise SchemaError(f"{label}: " + "; ".join(errors))


def with_declared_types(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select ``columns`` cast to their declared types, treating TIMESTAMP_NTZ values as UTC."""
    actual_types = dict(df.dtypes)

    def cast_sql(name: str, declared_type: str) -> str:
        if actual_types[name] == "timestamp_ntz":
            micros = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', {name})"
            return f"timestamp_micros({micros})"
        return f"CAST({name} AS {declared_type})"

    return df.selectExpr(
        *[f"{cast_sql(name, dtype)} AS {name}" for name, dtype in columns.items()]
    )


def conform_to_schema(
    df: DataFrame, columns: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Select, rename and cast columns using ``{source: (name, type)}``; failed casts yield null."""
    missing = [source for source in columns if source not in df.columns]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}; found {df.columns}")
    return df.select(
        [
            col(quoted(source)).try_cast(dtype).alias(name)
            for source, (name, dtype) in columns.items()
        ]
    )
