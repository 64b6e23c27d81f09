"""DuckDB reference SQL for the parts of the corpus queries that can be reproduced exactly."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, n, unnest(list_transform(range(1, len(words) - n + 2),
        lambda i: {'start': i, 'phrase': array_to_string(words[i:i + n - 1], ' ')}),
        recursive := true)
    FROM texts JOIN lengths ON NOT is_item OR n = least(len(words), 10)
), hits AS (
    SELECT d.id AS doc_id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.n)) AS word
    FROM windows d JOIN windows i USING (phrase) WHERE i.is_item AND NOT d.is_item
)
SELECT id AS doc_id, len(any_value(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits ON doc_id = id WHERE NOT is_item GROUP BY id
"""

QUALITY_BASE_MEASURES = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(list_transform(range(1, len(words) - 3),
        lambda i: {'start': i, 'phrase': array_to_string(words[i:i + 4], ' ')}), recursive := true)
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS n FROM (
        SELECT doc_id, unnest(range(start, start + 5)) AS word
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""
