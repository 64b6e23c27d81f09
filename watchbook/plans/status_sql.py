"""DuckDB SQL equivalents of the client and status queries."""

from watchbook.plans.common_sql import EVENTS, answers, state_as_of_sql

_REQUESTS = (
    "(SELECT DISTINCT request_id, cle_bdf, date_consultation FROM lookup_requests)"
)

STATUS_AS_OF = answers(_REQUESTS, "inscription")

LISTING_AS_OF = f"""
WITH {EVENTS}
SELECT q.*, l.date_inscription, l.type_incident, l.date_surveillance
FROM {_REQUESTS} q
LEFT JOIN listings l ON l.cle_bdf = q.cle_bdf AND l.date_inscription <= q.date_consultation
QUALIFY row_number() OVER (
    PARTITION BY request_id
    ORDER BY date_inscription DESC, date_surveillance DESC NULLS LAST, type_incident DESC NULLS LAST
) = 1
"""

WATCH_AS_OF = f"""
WITH {EVENTS}
SELECT q.*, max(w.date_surveillance) AS date_surveillance,
       count(DISTINCT w.date_surveillance) AS n_watches
FROM {_REQUESTS} q
LEFT JOIN watches w ON w.cle_bdf = q.cle_bdf AND w.date_surveillance <= q.date_consultation
GROUP BY ALL
"""

EFFECTIVE_STATUS_AS_OF = f"""
WITH asked AS (SELECT *, date_consultation AS day FROM {_REQUESTS})
SELECT * EXCLUDE (day) FROM ({state_as_of_sql("asked")})
"""

_NOT_PROMOTED_THAT_DAY = """
(e.statut = 'INSCRIT' AND e.type_incident = 'PAIEMENT'
 AND e.date_inscription = q.date_consultation) IS NOT TRUE"""

LOOKUP_ANSWER_AUDIT = f"""
WITH asked AS (SELECT DISTINCT cle_bdf, date_consultation FROM consultation),
expected AS ({answers("asked", "inscription", _NOT_PROMOTED_THAT_DAY)})
SELECT c.* EXCLUDE (file_date), x.statut AS expected_statut,
       x.date_surveillance AS expected_date_surveillance,
       x.date_inscription AS expected_date_inscription
FROM consultation c JOIN expected x USING (cle_bdf, date_consultation)
WHERE c.statut IS DISTINCT FROM x.statut
   OR c.date_surveillance IS DISTINCT FROM x.date_surveillance
   OR c.date_inscription IS DISTINCT FROM x.date_inscription
"""

STATUS_INTERVALS = f"""
WITH {EVENTS},
event_days AS (
    SELECT cle_bdf, date_surveillance AS date_consultation FROM watches
    UNION SELECT cle_bdf, date_inscription FROM listings),
runs AS (
    SELECT cle_bdf, statut, date_surveillance, date_inscription,
           min(date_consultation) AS valid_from
    FROM ({answers("event_days", "inscription")}) WHERE cle_bdf IS NOT NULL GROUP BY ALL)
SELECT cle_bdf, valid_from,
       lead(valid_from) OVER (PARTITION BY cle_bdf ORDER BY valid_from) AS valid_to,
       statut, date_surveillance, date_inscription
FROM runs
"""

REGISTER_SNAPSHOT_MERGE = f"""
WITH clients AS (SELECT DISTINCT cle_bdf, DATE 'infinity' AS date_consultation FROM inscription),
early AS (SELECT * FROM inscription WHERE file_date < DATE '2025-11-01'),
before AS ({answers("clients", "early")}),
after AS ({answers("clients", "inscription")})
SELECT a.* EXCLUDE (date_consultation),
       CASE WHEN b.statut = 'NON_INSCRIT' THEN 'inserted'
            WHEN a IS DISTINCT FROM b THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM after a JOIN before b ON a.cle_bdf = b.cle_bdf
WHERE a.statut != 'NON_INSCRIT'
"""

CLIENT_HISTORY = f"""
WITH {EVENTS},
entries AS (
    SELECT cle_bdf, date_surveillance::VARCHAR AS watch FROM watches
    UNION ALL BY NAME
    SELECT cle_bdf, concat(date_inscription, '|', type_incident, '|', date_surveillance) AS listing
    FROM listings)
SELECT cle_bdf, count(watch) AS n_watches, count(listing) AS n_listings,
       coalesce(string_agg(watch, ';' ORDER BY watch), '') AS watches,
       coalesce(string_agg(listing, ';' ORDER BY listing), '') AS listings
FROM entries WHERE cle_bdf IS NOT NULL GROUP BY cle_bdf
"""

KNOWN_CLIENTS = """
SELECT cle_bdf, min(file_date) AS first_seen,
       bool_or(registered) AS in_register, bool_or(NOT registered) AS looked_up
FROM (SELECT cle_bdf, file_date, true AS registered FROM inscription
      UNION ALL SELECT cle_bdf, file_date, false FROM consultation)
WHERE cle_bdf IS NOT NULL AND file_date < DATE '2025-11-01'
GROUP BY cle_bdf
"""

SCAN_HISTORY = f"""
WITH {EVENTS}
SELECT cle_bdf, kind, event_date, type_incident, date_surveillance, file_date
FROM (SELECT *, 'watch' AS kind, date_surveillance AS event_date FROM watches
      UNION ALL SELECT *, 'listing', date_inscription FROM listings)
WHERE file_date < DATE '2025-10-01'
"""

WATCH_EVENTS = f"WITH {EVENTS} SELECT cle_bdf, date_surveillance FROM watches"

LISTING_EVENTS = f"""
WITH {EVENTS} SELECT cle_bdf, date_inscription, type_incident, date_surveillance FROM listings
"""
