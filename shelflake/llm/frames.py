"""Helpers for joining an operator's results back to its input rows, preserving other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

# Composite key of id and text hash, which distinguishes documents that share an id.
DOCUMENT_KEY = ("doc_id", "version")


def document_key() -> dict[str, Column]:
    """Return the column expressions that compute ``DOCUMENT_KEY``."""
    return {"doc_id": col("doc_id").cast("long"), "version": xxhash64("text")}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and ``text``, dropping rows with a null id or text."""
    non_null_docs = docs.select("doc_id", "text").dropna()
    return non_null_docs.withColumns(document_key()).select(*DOCUMENT_KEY, "text")


def pack_and_join(docs: DataFrame, findings: DataFrame, **keys: Column) -> DataFrame:
    """Pack each row of ``docs`` into a ``doc`` struct and left-join ``findings`` on ``keys``."""
    key_cols = (key.alias(name) for name, key in keys.items())
    return docs.select(F.struct("*").alias("doc"), *key_cols).join(
        findings, list(keys), "left"
    )


def unpack_docs(joined: DataFrame, **columns: Column) -> DataFrame:
    """Unpack the ``doc`` struct from :func:`pack_and_join`, adding or replacing ``columns``."""
    doc = col("doc")
    for name, column in columns.items():
        doc = doc.withField(name, column)
    return joined.select(doc.alias("doc")).select("doc.*")


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add or replace top-level columns with the named fields of ``struct``."""
    return df.withColumns({name: struct[name] for name in field_names})
