"""Column expressions and join keys shared by the operators that read document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, xxhash64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies and orders documents, even when doc_id is null or shared by different texts.
DOCUMENT_KEY = ["id", "variant"]

_NULL_ID_SENTINEL = 2**63 - 1


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_with_document_key(documents: DataFrame, *columns: Column) -> DataFrame:
    """Select :data:`DOCUMENT_KEY` followed by ``columns``. Null ids map to a sentinel that sorts last."""
    return documents.select(
        coalesce(doc_id(), lit(_NULL_ID_SENTINEL)).alias("id"),
        xxhash64(text()).alias("variant"),
        *columns,
    )


def doc_id_from_key() -> Column:
    """Recover the original ``doc_id`` from :data:`DOCUMENT_KEY`."""
    return nullif("id", lit(_NULL_ID_SENTINEL)).alias("doc_id")


def document_struct() -> Column:
    """Pack all columns into a ``document`` struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("document")
