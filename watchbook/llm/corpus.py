"""Schemas and readers for the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from watchbook.llm import pages
from watchbook.operators.frames import union_all

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id string, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` and cast it to its declared schema.

    Missing columns raise an error, and extra columns are dropped.
    """
    df = spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")
    schema = StructType.fromDDL(SCHEMAS[name])
    return df.select(*(col(f.name).cast(f.dataType).alias(f.name) for f in schema))


def documents_with_metadata(docs: DataFrame, key: Column | str = "doc_id") -> DataFrame:
    """Select document text and metadata, using the source as host and the language as section."""
    language, source = col("lang"), col("source")
    metadata_columns = (
        language.alias("declared"),
        source.alias("host"),
        language.alias("section"),
    )
    return docs.select(key, "text", *metadata_columns)


def pages_with_metadata(crawl: DataFrame) -> DataFrame:
    """Extract text and metadata from each page's HTML and URL, in the same layout as documents."""
    return crawl.select(
        "page_id",
        pages.extract_main_text("html").alias("text"),
        pages.extract_declared_language("html").alias("declared"),
        pages.extract_host("url").alias("host"),
        pages.extract_section("url").alias("section"),
    )


def read_texts_with_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents and pages with metadata. Each row has either a ``doc_id`` or a ``page_id``."""
    docs, crawl = (read_table(spark, folder, name) for name in ("documents", "pages"))
    return union_all([documents_with_metadata(docs), pages_with_metadata(crawl)])
