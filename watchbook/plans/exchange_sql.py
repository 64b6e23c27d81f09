"""DuckDB SQL equivalents of the ingestion and export queries."""

from watchbook.plans.audit_sql import FILES, parse_date_sql
from watchbook.plans.common_sql import CSV_HEADER, CSV_LINE, FEED_NAMES, STACKED, days

_TEXT_COLUMNS = ("cle_bdf", "statut", "type_incident")
_DATE_COLUMNS = (
    "date_consultation",
    "date_surveillance",
    "date_inscription",
    "date_radiation",
)


def _select_fields_sql(columns: tuple[str, ...], sql_type: str) -> str:
    return ", ".join(
        f"nullif(fields[list_position(names, '{name}')], '')::{sql_type} AS {name}"
        for name in columns
    )


_REJECTIONS = f"""
checked AS (
    SELECT *, len(fields) != len(names) AS wrong_width,
           list_filter(range(1, len(names) + 1), lambda i: len(fields) = len(names)
               AND starts_with(names[i], 'date_') AND fields[i] != ''
               AND {parse_date_sql("fields[i]")} IS NULL)[1] AS bad
    FROM records WHERE record_no > 0),
rejections AS (
    SELECT lake_id, feed, file_name, if(wrong_width, 'wrong_width', 'bad_date') AS reason,
           record_no, names[bad] AS column_name, fields[bad] AS bad_value
    FROM checked WHERE wrong_width OR bad IS NOT NULL
    QUALIFY record_no = min(record_no) OVER (PARTITION BY lake_id, feed, file_name)
    UNION ALL BY NAME
    SELECT lake_id, feed, file_name, if(file_date IS NULL, 'bad_name', 'unreadable') AS reason
    FROM listed WHERE file_date IS NULL OR NOT readable)"""

INGEST_REJECTIONS = f"WITH {FILES}, {_REJECTIONS} SELECT * FROM rejections"

INGEST_LAKE = f"""
WITH {FILES}, {_REJECTIONS},
accepted AS MATERIALIZED (FROM checked ANTI JOIN rejections USING (lake_id, feed, file_name))
SELECT lake_id, feed, file_name, record_no, file_date,
       {_select_fields_sql(_TEXT_COLUMNS, "VARCHAR")}, {_select_fields_sql(_DATE_COLUMNS, "DATE")}
FROM accepted
"""

SCAN_FEED_LENIENT = rf"""
WITH {FILES},
lines AS (
    SELECT *, generate_subscripts(pieces, 1) AS line_no, string_split(unnest(pieces), ',') AS fields
    FROM (SELECT *, regexp_split_to_array(text, '\r?\n') AS pieces FROM counted))
SELECT lake_id, feed, file_name, line_no, file_date,
       {_select_fields_sql(_TEXT_COLUMNS + _DATE_COLUMNS, "VARCHAR")}
FROM lines WHERE line_no > 1 AND len(fields) >= len(names)
"""

_DECODED = ", ".join(f"{parse_date_sql(name)} AS {name}" for name in _DATE_COLUMNS)
_ANY_BAD = " OR ".join(
    f"t.{name} IS NOT NULL AND {parse_date_sql('t.' + name)} IS NULL"
    for name in _DATE_COLUMNS
)

DECODE_FEED = f"""
SELECT * REPLACE ({_DECODED}), {_ANY_BAD} AS has_bad_date FROM ({SCAN_FEED_LENIENT}) t
"""

ENCODE_FEED = f"WITH {STACKED} SELECT feed, file_date, {CSV_LINE} AS line FROM stacked"

EXPORT_DAILY_FILES = f"""
WITH lines AS ({ENCODE_FEED}),
calendar AS (SELECT {days("min(file_date)", "max(file_date)")} AS file_date FROM lines)
SELECT feed, file_date, count(line) AS n_rows,
       (strlen({CSV_HEADER}) + 2 + coalesce(sum(strlen(line) + 2), 0))::BIGINT AS size_bytes
FROM (SELECT * FROM calendar, {FEED_NAMES}) LEFT JOIN lines USING (feed, file_date)
GROUP BY feed, file_date
"""

_REISSUED_CTE = f"offered AS (FROM reissued_rows SEMI JOIN {FEED_NAMES} USING (feed))"

WRITE_DAYS_GUARDED = f"""
WITH {STACKED}, {_REISSUED_CTE},
afterwards AS (
    SELECT feed, file_date, feed AS filed FROM stacked SEMI JOIN offered USING (file_date)
    UNION ALL SELECT feed, file_date, NULL FROM offered ANTI JOIN stacked USING (file_date))
SELECT file_date,
       CASE count(DISTINCT filed) WHEN 0 THEN 'written' WHEN 3 THEN 'skipped' ELSE 'partial' END
           AS status,
       count(*) FILTER (feed = 'consultation') AS n_consultation,
       count(*) FILTER (feed = 'inscription') AS n_inscription,
       count(*) FILTER (feed = 'radiation') AS n_radiation
FROM afterwards GROUP BY file_date
"""

OVERWRITE_DAYS = f"""
WITH {STACKED}, {_REISSUED_CTE},
versions AS (
    SELECT *, file_date IN (SELECT file_date FROM offered) AS replaced
    FROM (SELECT feed, file_date, cle_bdf, false AS is_new FROM stacked
          UNION ALL SELECT feed, file_date, cle_bdf, true FROM offered))
SELECT feed, file_date, replaced, count(*) FILTER (NOT is_new) AS n_before,
       count(*) FILTER (is_new = replaced) AS n_after,
       count(DISTINCT cle_bdf) FILTER (is_new = replaced) AS n_keys
FROM (SELECT * FROM (SELECT DISTINCT file_date, replaced FROM versions), {FEED_NAMES})
LEFT JOIN versions USING (feed, file_date, replaced)
GROUP BY ALL
"""

COMPACT_FEEDS = f"""
WITH {STACKED}
SELECT * EXCLUDE (file_date, date_consultation),
       min(file_date) AS first_file_date, max(file_date) AS last_file_date, count(*) AS n_copies
FROM stacked WHERE feed != 'consultation' GROUP BY ALL
"""

_VALUE_COLUMNS = ", ".join(
    ("lake_id", "feed", "file_name", *_TEXT_COLUMNS, *_DATE_COLUMNS)
)

SYNC_TYPED_STORE = f"""
WITH old_files AS (WITH lake_files AS (FROM published_files), {FILES} FROM listed),
new_files AS (WITH {FILES} FROM listed),
old_rows AS (WITH lake_files AS (FROM published_files) SELECT {_VALUE_COLUMNS} FROM ({INGEST_LAKE})),
new_rows AS (SELECT {_VALUE_COLUMNS} FROM ({INGEST_LAKE})),
tallied AS (
    SELECT *, 'before' AS side FROM old_rows UNION ALL SELECT *, 'after' FROM new_rows
    UNION ALL SELECT *, 'inserted' FROM (FROM new_rows EXCEPT ALL FROM old_rows)
    UNION ALL SELECT *, 'deleted' FROM (FROM old_rows EXCEPT ALL FROM new_rows))
SELECT lake_id, feed, file_name,
       CASE WHEN o.readable IS NULL THEN 'added' WHEN n.readable IS NULL THEN 'removed'
            WHEN o.content IS DISTINCT FROM n.content THEN 'changed' ELSE 'unchanged' END
           AS change_kind,
       count(*) FILTER (side = 'before') AS n_before, count(*) FILTER (side = 'after') AS n_after,
       count(*) FILTER (side = 'inserted') AS n_inserted,
       count(*) FILTER (side = 'deleted') AS n_deleted
FROM old_files o FULL JOIN new_files n USING (lake_id, feed, file_name)
LEFT JOIN tallied USING (lake_id, feed, file_name)
GROUP BY ALL
"""
