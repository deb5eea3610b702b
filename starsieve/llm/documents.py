"""Shared helpers for document DataFrames, which have ``doc_id``, ``text`` and any extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)


def text_or_empty(column_name: str = "text") -> Column:
    """Cast the column to string, replacing nulls with empty strings."""
    return coalesce(col(column_name).cast("string"), lit(""))


def valid_utf8_text(column_name: str = "text") -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty(column_name))


def select_id_and_text(documents_df: DataFrame) -> DataFrame:
    return documents_df.select(
        col("doc_id").cast("bigint"), valid_utf8_text().alias("text")
    )


def document_key() -> Column:
    """Return a composite key that identifies and orders rows, even with duplicate or null ids.

    Rows with the same id and text share a key. Spark joins on structs are null-safe.
    """
    return struct(
        col("doc_id").alias("doc_id"), xxhash64(text_or_empty()).alias("edition")
    )


def digest(value: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 hash, as a compact join key for long values."""
    return substring(unhex(sha2(value, 256)), 1, 16)


def with_updated_text(df: DataFrame) -> DataFrame:
    """Flatten the ``document`` struct using the row's ``text``; recompute ``n_chars`` if present."""
    document = col("document").withField("text", col("text"))
    for field in df.schema["document"].dataType:
        if field.name == "n_chars":
            document = document.withField(
                "n_chars", length("text").cast(field.dataType)
            )
    return df.select(document.alias("document")).select("document.*")
