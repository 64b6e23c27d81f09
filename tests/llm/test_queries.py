"""Tests for the predefined corpus queries and pipeline. The corpora built here are synthetic."""

import re
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    save,
    with_conflicting_columns,
)
from tests.support import to_multiset
from watchbook.llm import queries, queries_sql
from watchbook.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS, read_table
from watchbook.llm.simhash import drop_near_duplicates
from watchbook.llm.suffix_dedup import remove_repeated_passages
from watchbook.workspace import scratch_table

QUERIES = [
    queries.quality_verdicts,
    queries.source_mix,
    queries.language_verdicts,
    queries.benchmark_overlap,
    queries.simhash_groups,
    queries.token_counts,
    queries.chat_perspectives,
    queries.quality_scores,
    queries.packed_sequences,
    queries.repeated_passages,
    corpus_pipeline.run,
]


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.quality_verdicts, queries_sql.QUALITY_BASE_MEASURES),
    ],
    ids=["benchmark_overlap", "quality_verdicts"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    sf_dir = data_dir / "sf0.01"
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{sf_dir / name}.parquet'")
        expected = conn.sql(sql).to_arrow_table()
    assert to_multiset(
        query(spark, str(sf_dir)).select(*expected.column_names)
    ) == to_multiset(expected)


@pytest.mark.parametrize("query", QUERIES)
def test_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    for name in SCHEMAS:
        save(tmp_path, name, [])
    assert query(spark, str(tmp_path)).collect() == []


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    benchmark_text = generate_text("item", 30)
    languages = ("en", "de", "fr")
    clean = [
        (n, generate_text(n, 600, languages[n % 3]), languages[n % 3], f"s{n % 4}")
        for n in range(40)
    ]
    clean += [
        (None, generate_text("no id", 90), None, None),
        (40, generate_text("long", 150_000), "en", "s0"),
    ]
    unknown_language = [(50, "Это текст на другом языке " * 9, "en", "s0")]
    unknown_language += [
        (60 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS[:3])
    ]
    duplicates = [
        clean[0],
        (70, *clean[1][1:]),
        (71, clean[3][1].upper() + " the", "en", "s1"),
    ]
    contaminated = [(80, f"{generate_text('host', 200)} {benchmark_text}", "en", "s2")]
    save(tmp_path, "documents", [(*row, 0) for row in clean])
    save(tmp_path, "benchmark", [("first", benchmark_text)])

    docs = documents(spark, clean + unknown_language + duplicates + contaminated)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        input_df = with_conflicting_columns(
            docs, "kept", "host", "contaminated", "size", "row"
        )
        docs = scratch_table(stage(spark, input_df, str(tmp_path)))
        results.append(records(docs))

    *_, decontaminated, mixed, packed = results
    for actual, expected in zip(
        results, (clean + duplicates + contaminated, clean + contaminated, clean)
    ):
        assert Counter(tuple(row.values())[:4] for row in actual) == Counter(expected)
    words_before, words_after = (
        sum(len(row["text"].split()) for row in rows)
        for rows in (decontaminated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=3)
    assert all(row["n_chars"] == len(row["text"]) for row in mixed)
    segments = (
        pair for row in packed for pair in zip(row["doc_ids"], row["doc_offsets"])
    )
    assert Counter(doc_id for doc_id, offset in segments if offset == 0) == Counter(
        row["doc_id"] for row in mixed
    )


@pytest.mark.parametrize(
    "operator",
    [
        drop_near_duplicates,
        remove_repeated_passages,
        lambda docs: queries.production_mix(docs).passages(docs),
    ],
)
def test_full_texts_are_shuffled_only_once(spark, tmp_path, capsys, operator):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    save(
        tmp_path,
        "documents",
        [(n, generate_text(n % 2, 60), "en", "web", 0) for n in range(4)],
    )
    operator(read_table(session, tmp_path, "documents")).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert (
        sum(bool(re.search(r"\btext#|\brow#", columns)) for columns in shuffle_inputs)
        == 1
    )
