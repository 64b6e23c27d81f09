"""Queries that run each operator on the full tables of a corpus folder with production settings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from watchbook.llm.chat import render_perspectives
from watchbook.llm.corpus import read_texts_with_metadata, read_table
from watchbook.llm.decontamination import find_contamination
from watchbook.llm.language import fit_text_model, identify_language
from watchbook.llm.mixing import MixResult, mix_sources, weights_in_turn
from watchbook.llm.packing import pack_documents
from watchbook.llm.quality_classifier import classify, fit_classifier
from watchbook.llm.quality_rules import screen
from watchbook.llm.simhash import find_near_duplicate_groups
from watchbook.llm.suffix_dedup import remove_repeated_passages
from watchbook.llm.token_counts import count_tokens
from watchbook.llm.vocabulary import Vocabulary
from watchbook.workspace import new_temp_folder

_TEXT_ID_COLUMNS = ("doc_id", "page_id")


def production_mix(docs: DataFrame) -> MixResult:
    """Mix sources with cyclic weights (3, 1, 2), a 150% word budget and at most two epochs each."""
    assign_weights = partial(weights_in_turn, weights=(3, 1, 2))
    return mix_sources(docs, assign_weights, total_share=1.5, max_epochs=2)


def production_sequences(
    docs: DataFrame, out: str | None = None, vocabulary: str = "byte_bpe_50k.tiktoken"
) -> DataFrame:
    """Write ``docs`` as packed sequences to ``out`` or a workspace temp folder and read them back."""
    spark = docs.sparkSession
    folder = out or new_temp_folder(spark, "packed")
    return pack_documents(docs, Vocabulary.load(vocabulary), folder).sequences(spark)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply quality rules with at most 5% false rejections per language, at 95% confidence."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return screen(docs, labels).verdicts


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix."""
    return production_mix(read_table(spark, sf_dir, "documents")).usage()


def language_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of every page and document using a model trained on the documents."""
    model = fit_text_model(read_table(spark, sf_dir, "documents"))
    return identify_language(
        read_texts_with_metadata(spark, sf_dir), model, [*_TEXT_ID_COLUMNS, "declared"]
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs, items = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents by SimHash of three-word shingles (Hamming distance <= 3)."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def token_counts(
    spark: SparkSession,
    sf_dir: str,
    vocabulary: str = "byte_bpe_50k.json",
    limit: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents with more than ``limit`` tokens."""
    counts_df = count_tokens(
        read_table(spark, sf_dir, "documents"), Vocabulary.load(vocabulary)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the corresponding loss mask."""
    return render_perspectives(read_table(spark, sf_dir, "conversations"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every page and document, setting ``kept`` where quality >= 0.5 and toxicity <= 0.5."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    classifier = fit_classifier(docs, labels, ("quality", "toxic"))
    scores_df = classify(
        read_texts_with_metadata(spark, sf_dir), classifier, _TEXT_ID_COLUMNS
    )
    return scores_df.withColumn(
        "kept", expr("(quality >= 0.5 AND toxic <= 0.5) IS TRUE")
    )


def packed_sequences(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 token ids."""
    return production_sequences(read_table(spark, sf_dir, "documents"), out)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents"))
