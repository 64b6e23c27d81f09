"""DuckDB SQL equivalents of the fixed-quota queries."""

from watchbook.plans.common_sql import days
from watchbook.plans.schedule_sql import PROMOTION_CALENDAR

DAILY_QUOTA = f"""
SELECT quota_date, count(cle_bdf) AS n_promotions,
       round_even(greatest(300 - n_promotions, 0) * 3 / 10, 0)::BIGINT AS n_direct,
       greatest(300 - n_promotions, 0) - n_direct AS n_watches
FROM (SELECT {days("DATE '2025-11-14'", "DATE '2026-01-31'")} AS quota_date)
LEFT JOIN ({PROMOTION_CALENDAR}) ON due_date = quota_date
GROUP BY quota_date
"""

ADMIT_CANDIDATES = f"""
WITH eligible AS (
    SELECT cle_bdf, min(date_candidature) AS day
    FROM candidates ANTI JOIN inscription USING (cle_bdf) ANTI JOIN consultation USING (cle_bdf)
    WHERE cle_bdf IS NOT NULL AND date_candidature BETWEEN DATE '2025-11-14' AND DATE '2026-01-31'
    GROUP BY cle_bdf),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY md5(cle_bdf)) AS place FROM eligible)
SELECT cle_bdf, if(place <= n_direct, 'INSCRIT', 'SURVEILLANCE') AS statut,
       if(place <= n_direct, 'SURENDETTEMENT', 'PAIEMENT') AS type_incident,
       if(place <= n_direct, NULL, day) AS date_surveillance,
       if(place <= n_direct, day, NULL) AS date_inscription, day AS file_date
FROM ranked JOIN ({DAILY_QUOTA}) ON quota_date = day
WHERE place <= n_direct + n_watches
"""
