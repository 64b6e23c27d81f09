"""DuckDB reference SQL for the audit queries."""

from watchbook.plans.common_sql import CSV_HEADER, FEED_NAMES, days

# Regex for well-formed UTF-8, matched against hex-encoded bytes.
_CONTINUATION_BYTE = "[89AB]."
_UTF_8 = (
    f"([0-7].|(C[2-9A-F]|D.){_CONTINUATION_BYTE}|(E0[AB].|E[1-9ABCEF]{_CONTINUATION_BYTE}|ED[89].){_CONTINUATION_BYTE}"
    f"|(F0[9AB].|F[1-3]{_CONTINUATION_BYTE}|F48.){_CONTINUATION_BYTE}{_CONTINUATION_BYTE})+"
)
_FIELD = r'(?:"(?:[^"]|"")*"?)?[^,\r\n]*'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*)(?:\r\n|\n|\r|$)"
_QUOTED_PARTS = r'(?s)^"((?:[^"]|"")*)"?(.*)$'
_UNQUOTED = f"""
if(starts_with(f, '"'), replace(regexp_extract(f, '{_QUOTED_PARTS}', 1), '""', '"')
                        || regexp_extract(f, '{_QUOTED_PARTS}', 2), f)"""


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a strict ``yyyy-MM-dd`` date, or null if invalid."""
    format_check = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"if({format_check}, try_cast({expr} AS DATE), NULL)"


FILES = f"""
listed AS (
    SELECT lake_id, folder AS feed, file_name, {parse_date_sql("file_name[:10]")} AS file_date, content,
           regexp_full_match(hex(content), '{_UTF_8}') IS TRUE AS readable,
           octet_length(content) AS size_bytes
    FROM lake_files
    WHERE folder IN ('consultation', 'inscription', 'radiation') AND ends_with(file_name, '.csv')),
counted AS (
    SELECT *, decode(if(readable, content, NULL)) AS text, string_split({CSV_HEADER}, ',') AS names
    FROM listed WHERE readable AND file_date IS NOT NULL),
records AS (
    SELECT lake_id, feed, file_name, file_date, names, record_no,
           if(record = '', [], list_transform(
               regexp_extract_all(',' || record, ',({_FIELD})', 1), lambda f: {_UNQUOTED}
           )) AS fields
    FROM (SELECT *, regexp_extract(unnest(ended), '{_RECORD}', 1) AS record,
                 generate_subscripts(ended, 1) - 1 AS record_no
          FROM (SELECT *, list_filter(regexp_extract_all(text, '{_RECORD}'), lambda r: r != '')
                          AS ended
                FROM counted))),
stats AS (
    SELECT lake_id, feed, file_name, file_date, n_rows, size_bytes, md5(content) AS md5
    FROM counted
    NATURAL JOIN (SELECT lake_id, feed, file_name, max(record_no) AS n_rows
                  FROM records GROUP BY ALL))"""

FOLDERS = f"""
folders AS (
    SELECT lake_id, folder FROM lake_files UNION SELECT lake_id, folder FROM lake_folders),
lakes AS (SELECT DISTINCT lake_id FROM folders),
absent AS (SELECT lake_id, feed FROM lakes, {FEED_NAMES} EXCEPT SELECT * FROM folders)"""

_GAPS = f"""
ranges AS (
    SELECT lake_id, feed, min(file_date) AS first_date, max(file_date) AS last_date
    FROM counted GROUP BY ALL),
gaps AS (
    SELECT lake_id, feed, {days("first_date", "last_date")} AS missing_date FROM ranges
    EXCEPT SELECT lake_id, feed, file_date FROM counted)"""

FILE_MANIFEST = (
    f"WITH {FILES} SELECT lake_id, feed, file_name, file_date, size_bytes FROM listed"
)

MISSING_FEEDS = f"WITH {FOLDERS} SELECT * FROM absent"

AUDIT_EVIDENCE = f"""
WITH {FILES}
SELECT lake_id, feed, file_name, 'unreadable' AS kind, file_date,
       CASE WHEN content IS NULL THEN 'no_content' WHEN size_bytes = 0 THEN 'zero_bytes'
            ELSE 'invalid_utf8' END AS detail,
       if(size_bytes > 0, length(regexp_extract(hex(content), '^{_UTF_8}')) // 2, NULL)
           AS byte_offset
FROM listed WHERE file_date IS NOT NULL AND NOT readable
UNION ALL
SELECT lake_id, feed, file_name, 'header_mismatch', file_date,
       regexp_extract(text, '{_RECORD}', 1), NULL
FROM counted SEMI JOIN (FROM records WHERE record_no = 0 AND fields != names)
USING (lake_id, feed, file_name)
UNION ALL
SELECT lake_id, feed, file_name, 'duplicate_date', file_date, md5(content), NULL
FROM counted QUALIFY count(*) OVER (PARTITION BY lake_id, feed, file_date) > 1
"""

BAD_FILENAMES = (
    f"WITH {FILES} SELECT lake_id, feed, file_name FROM listed WHERE file_date IS NULL"
)

UNREADABLE_FILES = f"{FILE_MANIFEST} WHERE file_date IS NOT NULL AND NOT readable"

FILE_STATS = f"WITH {FILES} SELECT *, n_rows = 0 AS is_empty FROM stats"

HEADER_MISMATCHES = f"""
WITH {FILES}
SELECT lake_id, feed, file_name, len(fields)::INT AS n_fields,
       starts_with(hex(content), 'EFBBBF') AS has_bom,
       array_to_string(list_filter(names, lambda n: NOT list_contains(fields, n)), ',')
           AS missing_columns
FROM records NATURAL JOIN counted WHERE record_no = 0 AND fields != names
"""

RAGGED_ROWS = f"""
WITH {FILES}
SELECT lake_id, feed, file_name, count(*) FILTER (len(fields) = 0) AS n_blank,
       count(*) FILTER (len(fields) BETWEEN 1 AND len(names)) AS n_short,
       count(*) FILTER (len(fields) > len(names)) AS n_long, min(record_no) AS first_record
FROM records WHERE record_no > 0 AND len(fields) != len(names) GROUP BY ALL
"""

LAKE_TOTALS = f"""
WITH {FILES}, {FOLDERS}
SELECT lake_id, count(file_name) AS n_files, coalesce(sum(n_rows), 0)::BIGINT AS n_rows
FROM lakes LEFT JOIN stats USING (lake_id) GROUP BY lake_id
"""

FEED_COVERAGE = f"""
WITH {FILES}
SELECT lake_id, feed, count(*) AS n_files, count(DISTINCT file_date) AS n_days,
       min(file_date) AS first_date, max(file_date) AS last_date, sum(n_rows)::BIGINT AS n_rows
FROM stats GROUP BY ALL
"""

_PER_FEED_SUMS = ", ".join(
    f"sum(if(feed = '{feed}', {column}, 0))::BIGINT AS {feed}_{unit}"
    for column, unit in (("n_rows", "rows"), ("size_bytes", "bytes"))
    for feed in ("consultation", "inscription", "radiation")
)

RUN_SUMMARY = f"""
WITH {FILES}
SELECT lake_id, file_date, {_PER_FEED_SUMS}, sum(size_bytes)::BIGINT AS total_bytes,
       count(DISTINCT feed) = 3 AS complete
FROM stats GROUP BY ALL
"""

DUPLICATE_DATES = f"""
WITH {FILES}
SELECT lake_id, feed, file_date, count(*) AS n_files, count(DISTINCT content) AS n_versions,
       string_agg(file_name, ', ' ORDER BY file_name) AS file_names
FROM counted GROUP BY ALL HAVING n_files > 1
"""

DUPLICATE_CONTENT = f"""
WITH {FILES}
SELECT lake_id, md5, count(*) AS n_files, bool_and(n_rows = 0) AS header_only,
       min(file_date) AS first_date, max(file_date) AS last_date
FROM stats GROUP BY ALL HAVING n_files > 1
"""

DUPLICATE_REPORT = f"""
WITH {FILES},
shown AS (
    SELECT lake_id, if(n_rows = 0, 'header_only', 'non_empty') AS category, md5,
           string_agg(feed || '/' || file_date, ', ' ORDER BY feed, file_date) AS members
    FROM stats GROUP BY 1, 2, 3 HAVING count(*) > 1
    QUALIFY row_number() OVER (PARTITION BY lake_id, category ORDER BY md5) <= 50)
SELECT lake_id,
       (row_number() OVER (PARTITION BY lake_id ORDER BY category = 'header_only', md5))::INT
           AS entry_no,
       category, md5, members
FROM shown
"""

RESAVED_DUPLICATES = f"""
WITH {FILES},
bodies AS (
    SELECT lake_id, feed, file_name, list(fields ORDER BY fields) AS body
    FROM records WHERE record_no > 0 GROUP BY ALL)
SELECT lake_id, feed, unnest(list(file_name)) AS file_name, min(file_name) AS group_file,
       count(*) AS n_files
FROM bodies NATURAL JOIN counted
GROUP BY lake_id, feed, body HAVING count(DISTINCT content) > 1
"""

MISSING_DAYS = f"WITH {FILES}, {_GAPS} SELECT * FROM gaps"

MISSING_DAYS_PREVIEW = f"""
WITH {FILES}, {_GAPS}
SELECT lake_id, feed, first_date, last_date, count(*) AS n_missing,
       array_to_string(list(missing_date ORDER BY missing_date)[:20], ', ')
           || if(count(*) > 20, ' ...', '') AS preview
FROM gaps NATURAL JOIN ranges GROUP BY 1, 2, 3, 4
"""

AUDIT_LAKE = f"""
WITH {FILES}, {FOLDERS}, {_GAPS}
SELECT lake_id, feed, if(file_date IS NULL, 'bad_name', 'unreadable') AS kind,
       file_name, file_date, NULL::BIGINT AS n
FROM listed WHERE file_date IS NULL OR NOT readable
UNION ALL
SELECT lake_id, feed, 'missing_folder', NULL, NULL, NULL FROM absent
UNION ALL
SELECT lake_id, feed, 'header_mismatch', file_name, file_date, NULL
FROM records WHERE record_no = 0 AND fields != names
UNION ALL
SELECT lake_id, feed, 'ragged_rows', file_name, file_date, count(*)
FROM records WHERE record_no > 0 AND len(fields) != len(names) GROUP BY ALL
UNION ALL
SELECT lake_id, feed, 'duplicate_date', NULL, file_date, count(*)
FROM counted GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT lake_id, feed, 'missing_days', NULL, min(missing_date), count(*) FROM gaps GROUP BY ALL
"""

AUDIT_VERDICT = f"""
WITH problems AS (SELECT lake_id, count(*) AS n FROM ({AUDIT_LAKE}) GROUP BY ALL),
doubles AS (SELECT lake_id, count(*) AS n FROM ({DUPLICATE_CONTENT}) GROUP BY ALL)
SELECT totals.*, coalesce(problems.n, 0) AS n_problems,
       coalesce(doubles.n, 0) AS n_duplicate_groups, problems.n IS NULL AS passed
FROM ({LAKE_TOTALS}) totals LEFT JOIN problems USING (lake_id) LEFT JOIN doubles USING (lake_id)
"""

PROBLEM_REPORT = f"""
SELECT lake_id,
       (row_number() OVER (
           PARTITION BY lake_id ORDER BY feed, kind, file_name NULLS FIRST, file_date NULLS FIRST
       ))::INT AS entry_no,
       feed, kind, file_name, file_date, n, count(*) OVER (PARTITION BY lake_id) AS n_problems
FROM ({AUDIT_LAKE}) QUALIFY entry_no <= 200
"""
