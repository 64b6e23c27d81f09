"""DuckDB SQL for the expected output of each streaming job once all input has arrived."""

from watchbook.plans.audit_sql import FILE_MANIFEST, FILE_STATS, MISSING_DAYS
from watchbook.plans.common_sql import EVENTS, answers
from watchbook.plans.daily_sql import register_rows_sql
from watchbook.plans.exchange_sql import INGEST_REJECTIONS
from watchbook.plans.rules_sql import VIOLATION_CONDITIONS

STREAM_DAILY_REGISTER = register_rows_sql("2025-11-14", "2026-01-31", on_time_only=True)

STREAM_LOOKUP_ANSWERS = f"""
WITH asked AS (SELECT DISTINCT * FROM lookup_requests),
known AS (
    SELECT *, TIMESTAMP '-infinity' AS since FROM inscription
    UNION ALL BY NAME
    SELECT cle_bdf, 'SURVEILLANCE' AS statut, date_incident AS date_surveillance,
           received_at AS since
    FROM admissions WHERE type_incident = 'PAIEMENT'
    UNION ALL BY NAME
    SELECT cle_bdf, 'INSCRIT' AS statut, date_incident AS date_inscription, received_at AS since
    FROM admissions WHERE type_incident = 'SURENDETTEMENT')
SELECT * EXCLUDE (received_at) FROM ({answers("asked", "known", "e.since <= q.received_at")})
"""

STREAM_CLIENT_STATUS = """
WITH clients AS (
    SELECT cle_bdf, max(date_surveillance) FILTER (statut = 'SURVEILLANCE') AS last_watch,
           max(date_inscription) FILTER (statut = 'INSCRIT') AS last_listing
    FROM inscription WHERE cle_bdf IS NOT NULL GROUP BY cle_bdf),
dated AS (
    SELECT *, (SELECT min(date_radiation) FROM radiation r
               WHERE r.cle_bdf = c.cle_bdf AND r.date_inscription = last_listing) AS delisted_on
    FROM clients c WHERE coalesce(last_watch, last_listing) IS NOT NULL)
SELECT cle_bdf,
       CASE WHEN delisted_on IS NOT NULL THEN 'RADIE'
            WHEN last_listing IS NOT NULL THEN 'INSCRIT' ELSE 'SURVEILLANCE' END AS state,
       last_watch, last_listing, delisted_on
FROM dated
"""

STREAM_DELISTING_MATCH = f"""
WITH {EVENTS}
SELECT cle_bdf, date_inscription, date_radiation,
       (date_radiation - date_inscription)::INT AS delay_days,
       min(greatest(l.file_date, r.file_date)) AS confirmed_on
FROM radiation r JOIN listings l USING (cle_bdf, date_inscription)
WHERE date_radiation - date_inscription BETWEEN 18 AND 24
GROUP BY ALL
"""

STREAM_OVERDUE_WATCHES = f"""
WITH {EVENTS}
SELECT DISTINCT cle_bdf, date_surveillance, deadline
FROM (SELECT *, date_surveillance + 37 AS deadline FROM watches) w
WHERE cle_bdf IS NOT NULL AND file_date <= deadline
  AND deadline < (SELECT max(file_date) FROM inscription)
  AND NOT EXISTS (FROM watches n WHERE n.cle_bdf = w.cle_bdf AND n.file_date <= deadline
                  AND n.date_surveillance > w.date_surveillance)
  AND NOT EXISTS (FROM listings l WHERE l.cle_bdf = w.cle_bdf AND l.file_date <= deadline)
"""

_LOOKUP_FLAGS = ", ".join(
    f"{sql} AS {rule}" for rule, sql in VIOLATION_CONDITIONS["consultation"].items()
)

STREAM_RULE_MONITOR = f"""
SELECT file_date, count(*) AS n_rows,
       count(*) FILTER (R7) AS n_future_watch, count(*) FILTER (R8) AS n_future_listing,
       count(*) FILTER (R9) AS n_bad_watch, count(*) FILTER (R10) AS n_bad_listing,
       count(*) FILTER (R7 OR R8 OR R9 OR R10) AS n_bad_rows
FROM (SELECT file_date, {_LOOKUP_FLAGS} FROM consultation) GROUP BY file_date
"""

STREAM_REQUEST_VOLUME = """
SELECT received_at::DATE AS received_date, hour(received_at)::INT AS received_hour,
       count(*) AS n_requests, count(DISTINCT cle_bdf) AS n_clients,
       count(*) FILTER (date_consultation < received_at::DATE) AS n_backdated,
       count(*) FILTER (cle_bdf IS NULL OR date_consultation IS NULL) AS n_incomplete
FROM (SELECT DISTINCT * FROM lookup_requests) GROUP BY 1, 2
"""

STREAM_FILE_INGEST = f"""
SELECT lake_id, feed, count(*) FILTER (reason IS NULL) AS n_accepted, count(reason) AS n_rejected,
       sum(if(reason IS NULL, n_rows, 0))::BIGINT AS n_rows,
       max(m.file_date) FILTER (reason IS NULL) AS last_file_date
FROM ({FILE_MANIFEST}) m
LEFT JOIN ({INGEST_REJECTIONS}) USING (lake_id, feed, file_name)
LEFT JOIN ({FILE_STATS}) USING (lake_id, feed, file_name)
GROUP BY lake_id, feed
"""

STREAM_LAKE_GAPS = f"""
SELECT lake_id, feed, min(missing_date) AS gap_start, max(missing_date) AS gap_end,
       count(*)::INT AS n_days
FROM (SELECT *, row_number() OVER (PARTITION BY lake_id, feed ORDER BY missing_date) AS n
      FROM ({MISSING_DAYS}))
GROUP BY lake_id, feed, missing_date - n::INT
"""
