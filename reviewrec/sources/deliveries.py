"""Parse delivered review files, which may have differing headers and malformed records.

Spark's CSV source applies one header to all files and exposes neither record numbers nor field
counts. Each file is therefore read as a single string and split with two regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_remove,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    substr,
    when,
)

from reviewrec.functions.expressions import prevent_inlining
from reviewrec.runtime import parallelism, estimate_scan_bytes
from reviewrec.sources.csv_files import REQUIRED_REVIEW_HEADERS, REVIEW_LAYOUT

REJECTION_REASONS = ("missing_column", "field_count", "bad_rating")
BYTES_PER_TASK = 16 << 20

# A field is an optional quoted part, then anything up to a comma or line ending. Possessive
# quantifiers prevent backtracking, so very long fields match in linear time without stack overflow.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_RATING_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_BYTE_ORDER_MARK = "\ufeff"

_COLUMNS = [name for name, _ in REVIEW_LAYOUT.values()]


def _split_records(text: Column) -> Column:
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return array_remove(regexp_extract_all(without_bom, lit(_RECORD_PATTERN), 1), "")


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)


def _unquote_field_sql(field: str) -> str:
    """Return SQL that unquotes a raw CSV field and converts empty values to null."""
    return f"""CASE
        WHEN {field} IN ('', '""') THEN NULL
        WHEN {field} LIKE '"%"' THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field}
    END"""


def parse_deliveries(files: DataFrame) -> DataFrame:
    """Parse (file_id, csv_text) into one row per record, with typed values and a rejection reason.

    ``reason`` is null for an accepted record. A file without records produces one row with a
    null ``record_no``. Pass the result to `accepted`, `rejected` and `ledger`.
    """

    def field_sql(header: str) -> str:
        return _unquote_field_sql(
            f"get(fields, int(array_position(header, '{header}')) - 1)"
        )

    missing_headers = array_except(lit(list(REQUIRED_REVIEW_HEADERS)), "header")
    reason = (
        when(isnull("record"), None)
        .when(size(missing_headers) > 0, "missing_column")
        .when(size("fields") != size("header"), "field_count")
        .when(~col("rating").rlike(_RATING_PATTERN), "bad_rating")
    )
    return (
        files.select(
            "file_id", prevent_inlining(_split_records(col("csv_text"))).alias("lines")
        )
        .withColumn("header", _split_fields(get("lines", 0)))
        .withColumn(
            "header",
            prevent_inlining(
                expr(f"transform(header, name -> {_unquote_field_sql('name')})")
            ),
        )
        .selectExpr(
            "*", "posexplode_outer(slice(lines, 2, size(lines))) AS (at, record)"
        )
        .select(
            "file_id",
            "header",
            "at",
            "record",
            prevent_inlining(_split_fields(col("record"))).alias("fields"),
        )
        .selectExpr(
            "*",
            *[
                f"{field_sql(header)} AS {name}"
                for header, (name, _) in REVIEW_LAYOUT.items()
            ],
        )
        .withColumn("reason", reason)
        .selectExpr(
            "file_id",
            "at + 1 AS record_no",
            "reason",
            "if(reason IS NULL, NULL, record) AS record",
            *[
                f"try_cast({name} AS {dtype}) AS {name}"
                for name, dtype in REVIEW_LAYOUT.values()
            ],
        )
    )


def _is_accepted() -> Column:
    return col("record_no").isNotNull() & col("reason").isNull()


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(_is_accepted()).select("file_id", "record_no", *_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their rejection reason and raw text."""
    return parsed.dropna(subset="reason").select(
        "file_id", "record_no", "reason", "record"
    )


def ledger(parsed: DataFrame) -> DataFrame:
    """Return record counts per file: total, accepted and rejected by reason."""
    return parsed.groupBy("file_id").agg(
        count("record_no").alias("records"),
        count_if(_is_accepted()).alias("accepted"),
        *[
            count_if(col("reason") == reason).alias(reason)
            for reason in REJECTION_REASONS
        ],
    )


def write_delivery_files(files: DataFrame, path: str) -> None:
    """Write each (file_id, csv_text) row as a CSV file in a ``file_id=<id>`` partition."""
    files.select("file_id", "csv_text").write.partitionBy("file_id").text(path)


def read_delivery_files(spark: SparkSession, path: str) -> DataFrame:
    """Read (file_id, csv_text) from ``path``, using the layout of `write_delivery_files`."""
    raw_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    file_id = regexp_extract("_metadata.file_path", r".*file_id=(-?\d+)", 1).cast(
        "bigint"
    )
    # Without coalescing, Spark creates a task and an output file for every few dozen small files.
    num_partitions = max(
        parallelism(spark), estimate_scan_bytes(raw_df) // BYTES_PER_TASK
    )
    return raw_df.select(
        file_id.alias("file_id"), col("value").alias("csv_text")
    ).coalesce(num_partitions)
