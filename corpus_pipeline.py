"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. Every stage except the last returns exactly the
``documents`` columns; extra columns are dropped. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from watchbook.llm.corpus import DOCUMENT_COLUMNS, documents_with_metadata, read_table
from watchbook.llm.decontamination import find_contamination
from watchbook.llm.keys import DOC_KEY, document_key
from watchbook.llm.language import fit_text_model, identify_language
from watchbook.llm.queries import production_mix, production_sequences
from watchbook.llm.simhash import PopcountGrids, drop_near_duplicates
from watchbook.operators.skew import LookupTable
from watchbook.workspace import scratch_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows with an unknown or low-confidence language, including null and empty texts."""
    model = fit_text_model(read_table(spark, sf_dir, "documents"))
    join_key = struct(document_key(), "lang", "source").alias(DOC_KEY)
    predictions = identify_language(
        documents_with_metadata(docs, join_key), model, [DOC_KEY]
    )
    rejected_keys = LookupTable(
        predictions.filter("NOT kept").select(DOC_KEY).distinct(), [DOC_KEY]
    )
    return rejected_keys.onto(
        docs.select(*DOCUMENT_COLUMNS, join_key), "left_anti"
    ).drop(DOC_KEY)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, exact copies and repeated rows, keeping the lowest ID per group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), 3, PopcountGrids(max_distance=3)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word n-gram with a benchmark item. Null and empty texts are kept."""
    flagged = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), keep=DOCUMENT_COLUMNS
    )
    return flagged.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row each time the mix samples a document or passage, keeping the document ID.

    Texts without words are never sampled, and ``n_chars`` is the length of the sampled passage.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return (
        production_mix(docs)
        .passages(docs)
        .withColumn("n_chars", length("text").cast("long"))
    )


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into token ID matrices; return one row per sequence."""
    return production_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
    ("token_id_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
