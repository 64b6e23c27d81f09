"""DuckDB SQL equivalents of the promotion and delisting schedule queries."""

from watchbook.plans.common_sql import (
    EVENTS,
    bucket,
    delisting_delay,
    promotion_delay,
    will_delist,
)

_KEYS = "(SELECT DISTINCT cle_bdf FROM inscription WHERE cle_bdf IS NOT NULL)"
_PROMOTION_DAY = f"date_surveillance + {promotion_delay()}"
_DELISTING_DAY = f"date_inscription + {delisting_delay()}"

HASH_BUCKET = f"SELECT *, {bucket('shard:', 1000)} AS bucket FROM inscription"

KEY_SCHEDULE = " UNION ALL ".join(f"""
    SELECT cle_bdf, '{byte_order}' AS byte_order, {promotion_delay(byte_order)} AS promotion_delay,
           {bucket("radp:", 10000, byte_order)} AS delisting_bucket, {will_delist(byte_order)} AS will_delist,
           {delisting_delay(byte_order)} AS delisting_delay
    FROM {_KEYS}
    """ for byte_order in ("big", "little"))

BYTE_ORDER_DRIFT = f"""
SELECT *, count(*) AS n_clients
FROM (SELECT {promotion_delay("little")} - {promotion_delay("big")} AS shift_days,
             {will_delist("big")} AS delisted_big, {will_delist("little")} AS delisted_little
      FROM {_KEYS})
GROUP BY ALL
"""

LATEST_WATCH = f"""
WITH {EVENTS}
SELECT cle_bdf, max(date_surveillance) AS date_surveillance
FROM watches WHERE cle_bdf IS NOT NULL GROUP BY cle_bdf
"""

SCHEDULE_PROMOTIONS = (
    f"WITH {EVENTS} SELECT *, {_PROMOTION_DAY} AS due_date FROM watches"
)

SELECT_FOR_DELISTING = f"WITH {EVENTS} SELECT * FROM listings WHERE {will_delist()}"

SCHEDULE_DELISTINGS = (
    f"WITH {EVENTS} SELECT *, {_DELISTING_DAY} AS due_date FROM listings"
)

DUE_PROMOTIONS = f"""
WITH {EVENTS},
latest AS (
    SELECT cle_bdf, max(date_surveillance) AS date_surveillance, DATE '2025-11-14' AS day
    FROM watches WHERE file_date < DATE '2025-11-14' GROUP BY cle_bdf)
SELECT cle_bdf, 'INSCRIT' AS statut, 'PAIEMENT' AS type_incident, date_surveillance,
       day AS date_inscription, day AS file_date
FROM latest w
WHERE {_PROMOTION_DAY} = day AND NOT EXISTS (
    FROM listings l WHERE l.cle_bdf = w.cle_bdf AND l.file_date < day AND l.date_inscription <= day)
"""

DUE_DELISTINGS = f"""
SELECT cle_bdf, date_inscription, due_date AS date_radiation, type_incident, due_date AS file_date
FROM ({SCHEDULE_DELISTINGS}) l
WHERE l.file_date < due_date AND due_date = DATE '2025-11-14' AND {will_delist()}
"""

PROMOTION_CALENDAR = f"""
WITH {EVENTS}
SELECT * FROM (SELECT *, {_PROMOTION_DAY} AS due_date FROM ({LATEST_WATCH})) w
WHERE due_date >= DATE '2025-11-14' AND NOT EXISTS (
    FROM listings l WHERE l.cle_bdf = w.cle_bdf AND l.date_inscription <= w.due_date)
"""

DELISTING_CALENDAR = f"""
SELECT cle_bdf, type_incident, date_inscription, due_date FROM ({SCHEDULE_DELISTINGS})
WHERE due_date >= DATE '2025-11-14' AND {will_delist()}
"""

MISSED_PROMOTIONS = f"""
WITH {EVENTS}
SELECT cle_bdf, min(date_surveillance) AS date_surveillance, min(due_date) AS due_date,
       (SELECT min(date_inscription) FROM listings l WHERE l.cle_bdf = w.cle_bdf) AS listed_later
FROM ({SCHEDULE_PROMOTIONS}) w
WHERE due_date <= DATE '2025-11-13'
  AND NOT EXISTS (FROM watches n WHERE n.cle_bdf = w.cle_bdf
                  AND n.date_surveillance BETWEEN w.date_surveillance + 1 AND w.due_date - 1)
  AND NOT EXISTS (FROM listings l WHERE l.cle_bdf = w.cle_bdf AND l.date_inscription <= w.due_date)
GROUP BY cle_bdf
"""

MISSED_DELISTINGS = f"""
SELECT DISTINCT cle_bdf, date_inscription, due_date,
       due_date NOT IN (SELECT file_date FROM radiation) AS day_unfiled
FROM ({SCHEDULE_DELISTINGS}) l ANTI JOIN radiation USING (cle_bdf, date_inscription)
WHERE due_date <= DATE '2025-11-13' AND {will_delist()}
"""


def _matches_schedule_sql(byte_order: str) -> str:
    on_time = f"date_radiation = date_inscription + {delisting_delay(byte_order)}"
    return f"({will_delist(byte_order)} AND {on_time}) IS TRUE"


DELISTING_SCHEDULE_AUDIT = f"""
SELECT file_date,
       count(*) FILTER (big AND NOT little) AS n_big_only,
       count(*) FILTER (little AND NOT big) AS n_little_only,
       count(*) FILTER (big AND little) AS n_both,
       count(*) FILTER (NOT big AND NOT little) AS n_neither,
       CASE sign(n_big_only - n_little_only)
            WHEN 1 THEN 'big' WHEN -1 THEN 'little' ELSE 'unclear' END AS byte_order
FROM (SELECT file_date, {_matches_schedule_sql("big")} AS big, {_matches_schedule_sql("little")} AS little FROM radiation)
GROUP BY file_date
"""
