"""DuckDB reference SQL for the daily run."""

from watchbook.plans.audit_sql import parse_date_sql
from watchbook.plans.common_sql import (
    CSV_HEADER,
    CSV_LINE,
    FEED_NAMES,
    IS_LISTING,
    IS_WATCH,
    answers,
    delisting_delay,
    promotion_delay,
    will_delist,
)
from watchbook.plans.exchange_sql import SCAN_FEED_LENIENT


def register_rows_sql(
    start_date: str, end_date: str, byte_order: str = "big", on_time_only: bool = False
) -> str:
    """Build SQL for the union of feed rows the daily job writes over an inclusive date range."""

    def build_input_filter(date_column: str) -> str:
        in_range = f"{date_column} BETWEEN DATE '{start_date}' AND DATE '{end_date}' AND cle_bdf IS NOT NULL"
        return (
            f"{in_range} AND {date_column} >= received_at::DATE"
            if on_time_only
            else in_range
        )

    return f"""
    WITH admitted AS (
        SELECT cle_bdf, if(type_incident = 'PAIEMENT', 'SURVEILLANCE', 'INSCRIT') AS statut,
               type_incident,
               if(type_incident = 'PAIEMENT', date_incident, NULL) AS date_surveillance,
               if(type_incident = 'PAIEMENT', NULL, date_incident) AS date_inscription,
               date_incident AS file_date
        FROM (SELECT DISTINCT * FROM admissions)
        WHERE {build_input_filter("date_incident")} AND type_incident IN ('PAIEMENT', 'SURENDETTEMENT')),
    given AS (FROM inscription WHERE file_date < DATE '{start_date}' UNION ALL BY NAME FROM admitted),
    promoted AS (
        SELECT cle_bdf, 'INSCRIT' AS statut, 'PAIEMENT' AS type_incident,
               min(date_surveillance) AS date_surveillance,
               min(due) AS date_inscription, min(due) AS file_date
        FROM (SELECT cle_bdf, date_surveillance, date_surveillance + {promotion_delay(byte_order)} AS due
              FROM given WHERE {IS_WATCH}) w
        WHERE due BETWEEN DATE '{start_date}' AND DATE '{end_date}' AND NOT EXISTS (
            FROM given e WHERE e.cle_bdf = w.cle_bdf AND e.file_date < w.due AND (
                e.statut = 'SURVEILLANCE' AND e.date_surveillance > w.date_surveillance
                OR e.statut = 'INSCRIT' AND e.date_inscription <= w.due))
        GROUP BY cle_bdf),
    register AS (FROM given UNION ALL BY NAME SELECT *, file_date AS hidden_on FROM promoted),
    delisted AS (
        SELECT cle_bdf, type_incident, date_inscription,
               date_inscription + {delisting_delay(byte_order)} AS date_radiation
        FROM register WHERE {IS_LISTING} AND {will_delist(byte_order)}),
    asked AS (
        SELECT DISTINCT request_id, cle_bdf, date_consultation FROM lookup_requests
        WHERE {build_input_filter("date_consultation")}),
    answered AS ({answers("asked", "register", "e.hidden_on IS DISTINCT FROM q.date_consultation")})
    SELECT feed, file_date, cle_bdf, statut, type_incident,
           date_consultation, date_surveillance, date_inscription, date_radiation
    FROM (SELECT 'consultation' AS feed, date_consultation AS file_date, * FROM answered
          UNION ALL BY NAME SELECT 'inscription' AS feed, * FROM promoted
          UNION ALL BY NAME SELECT 'inscription' AS feed, * FROM admitted
          UNION ALL BY NAME
          SELECT 'radiation' AS feed, date_radiation AS file_date, * FROM delisted)
    WHERE file_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'
    """


DAILY_REGISTER_RUN = register_rows_sql("2025-11-14", "2025-11-14")

REGISTER_BACKFILL = register_rows_sql("2025-11-14", "2026-01-31")

REGENERATE_DAY = register_rows_sql("2025-08-19", "2025-08-19")

DAY_EVENTS = f"""
SELECT cle_bdf, statut, type_incident, date_surveillance, date_inscription, file_date
FROM ({DAILY_REGISTER_RUN}) WHERE feed = 'inscription'
"""

DAILY_RUN_AND_PUBLISH = f"""
WITH written AS ({register_rows_sql("2025-11-14", "2025-11-14", "little")}),
lines AS (SELECT feed, strlen({CSV_LINE}) + 2 AS bytes FROM written),
sizes AS (
    SELECT feed, DATE '2025-11-14' AS file_date, count(bytes) AS n_rows,
           (strlen({CSV_HEADER}) + 2 + coalesce(sum(bytes), 0))::BIGINT AS size_bytes
    FROM {FEED_NAMES} LEFT JOIN lines USING (feed) GROUP BY feed)
SELECT unnest(['local', 'remote']) AS place, *, (sum(size_bytes) OVER ())::BIGINT AS total_bytes
FROM sizes
"""

DAILY_RUN_FROM_FILES = f"""
WITH lines AS (
    SELECT *, {parse_date_sql("date_surveillance")} AS watched,
           {parse_date_sql("date_inscription")} AS listed, DATE '2025-11-14' AS day
    FROM ({SCAN_FEED_LENIENT}) WHERE feed = 'inscription'),
history AS (
    SELECT * FROM lines
    WHERE file_date < day AND cle_bdf IS NOT NULL
      AND (watched IS NULL) = (date_surveillance IS NULL)
      AND (listed IS NULL) = (date_inscription IS NULL)),
clients AS (
    SELECT lake_id, cle_bdf, day, max(watched) FILTER (statut = 'SURVEILLANCE') AS watched,
           min(listed) FILTER (statut = 'INSCRIT') AS listed
    FROM history GROUP BY ALL)
SELECT lake_id, 'inscription' AS feed, cle_bdf, 'PAIEMENT' AS type_incident,
       watched AS date_surveillance, day AS date_inscription, NULL::DATE AS date_radiation
FROM clients WHERE watched + {promotion_delay()} = day AND (listed <= day) IS NOT TRUE
UNION ALL
SELECT lake_id, 'radiation', cle_bdf, type_incident, NULL, listed, day
FROM history WHERE statut = 'INSCRIT' AND {will_delist()} AND listed + {delisting_delay()} = day
"""
