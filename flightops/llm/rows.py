"""Identity of documents while only part of a row travels through a job."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def document_key() -> Column:
    """Orders documents by ``doc_id``, null last, then by a hash of the text.
    Rows equal in both are one document."""
    return F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"),
                    F.xxhash64("text").alias("text_hash"))
