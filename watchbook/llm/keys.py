"""Composite document key for joining results back to the rows they came from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import isnull, struct, xxhash64

DOC_KEY = "_doc"


def document_key(text_hash: Column | None = None) -> Column:
    """Build a join key that distinguishes documents even if their ids are null or duplicated.

    The key sorts by ``doc_id`` with nulls last, and is equal for rows with the same id and text.
    Pass a precomputed ``text_hash`` if the ``text`` column has been dropped.
    """
    text_hash = (xxhash64("text") if text_hash is None else text_hash).alias(
        "text_hash"
    )
    return struct(isnull("doc_id").alias("is_unnamed"), "doc_id", text_hash).alias(
        DOC_KEY
    )
