"""DuckDB SQL equivalents of the analyst reports."""

from watchbook.plans.common_sql import (
    EVENTS,
    FEED_NAMES,
    STACKED,
    days,
    state_as_of_sql,
)
from watchbook.schema import FEEDS, table_columns

_CLIENTS = "(SELECT DISTINCT cle_bdf FROM inscription WHERE cle_bdf IS NOT NULL)"
_ANSWERS = "['NON_INSCRIT', 'SURVEILLANCE', 'INSCRIT']"

DAILY_REGISTER_STOCK = f"""
WITH turning_points AS (
    SELECT DISTINCT cle_bdf, unnest([date_surveillance, date_inscription]) AS day FROM inscription
    UNION SELECT cle_bdf, date_radiation FROM radiation),
periods AS (
    SELECT *, lead(day, 1, DATE 'infinity') OVER (PARTITION BY cle_bdf ORDER BY day) AS until
    FROM ({state_as_of_sql("turning_points")}) WHERE day IS NOT NULL),
calendar AS (SELECT {days("DATE '2025-01-01'", "DATE '2025-11-13'")} AS stock_date)
SELECT stock_date, count(*) FILTER (state = 'SURVEILLANCE') AS n_watched,
       count(*) FILTER (state = 'INSCRIT') AS n_listed,
       count(*) FILTER (state = 'RADIE') AS n_delisted
FROM calendar LEFT JOIN periods ON day <= stock_date AND stock_date < until
GROUP BY stock_date
"""

WATCH_COHORT_FUNNEL = f"""
WITH {EVENTS},
watched AS (
    SELECT cle_bdf, min(date_surveillance) AS watched_on
    FROM watches WHERE cle_bdf IS NOT NULL GROUP BY cle_bdf),
promoted AS (
    SELECT *, (SELECT min(date_inscription) FROM listings l
               WHERE l.cle_bdf = w.cle_bdf AND type_incident = 'PAIEMENT'
                 AND date_inscription > watched_on) AS promoted_on
    FROM watched w),
paths AS (
    SELECT *, (SELECT min(date_radiation) FROM radiation r
               WHERE r.cle_bdf = p.cle_bdf AND date_inscription = promoted_on
                 AND date_radiation > promoted_on) AS ended_on
    FROM promoted p)
SELECT date_trunc('month', watched_on)::DATE AS cohort, count(*) AS n_watched,
       count(promoted_on) AS n_promoted, count(ended_on) AS n_delisted,
       n_delisted / nullif(n_promoted, 0) AS delisting_rate,
       avg(promoted_on - watched_on) AS avg_days_to_promotion,
       avg(ended_on - promoted_on) AS avg_days_to_delisting
FROM paths GROUP BY 1
"""

STATUS_PROJECTION = f"""
WITH RECURSIVE month_ends AS (
    SELECT cle_bdf, last_day(make_date(2025, unnest(range(1, 11)), 1)) AS day FROM {_CLIENTS}),
observed AS (
    SELECT *, lead(state) OVER (PARTITION BY cle_bdf ORDER BY day) AS next_state
    FROM ({state_as_of_sql("month_ends")})),
kinds AS (SELECT unnest(['SURVEILLANCE', 'INSCRIT', 'RADIE']) AS state),
chances AS (
    SELECT state, coalesce(next_state, state) AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY state) AS chance
    FROM kinds LEFT JOIN (FROM observed WHERE next_state IS NOT NULL) USING (state) GROUP BY 1, 2),
projected AS (
    SELECT 0 AS step, state, (count(*) FILTER (day = DATE '2025-10-31'))::DOUBLE AS expected_clients
    FROM kinds LEFT JOIN observed USING (state) GROUP BY state
    UNION ALL
    SELECT step + 1, kinds.state, sum(if(target = kinds.state, expected_clients * chance, 0))
    FROM projected JOIN chances USING (state), kinds WHERE step < 12 GROUP BY 1, 2)
SELECT * FROM projected
"""

DELISTING_SURVIVAL = f"""
WITH {EVENTS},
cases AS (
    SELECT l.cle_bdf, l.date_inscription, l.type_incident, min(r.date_radiation) AS ended_on
    FROM listings l
    LEFT JOIN radiation r ON r.cle_bdf = l.cle_bdf AND r.date_inscription = l.date_inscription
         AND r.date_radiation BETWEEN r.date_inscription + 1 AND DATE '2025-11-13'
    WHERE l.cle_bdf IS NOT NULL AND l.date_inscription <= DATE '2025-11-13'
      AND l.type_incident IN ('PAIEMENT', 'SURENDETTEMENT')
    GROUP BY ALL),
ages AS (
    SELECT type_incident, age::INT AS age_days,
           count(*) FILTER (coalesce(ended_on, DATE '2025-11-13') - date_inscription >= age)
               AS n_at_risk,
           count(*) FILTER (ended_on - date_inscription = age) AS n_ended
    FROM (SELECT *, unnest(range(1, 121)) AS age FROM cases) GROUP BY ALL)
SELECT *, product(if(n_at_risk = 0, 1, 1 - n_ended / n_at_risk))
          OVER (PARTITION BY type_incident ORDER BY age_days) AS survival
FROM ages
"""

STATUS_TRANSITIONS = f"""
WITH daily AS (
    SELECT cle_bdf, date_consultation AS day, max(list_position({_ANSWERS}, statut)) AS level
    FROM consultation
    WHERE cle_bdf IS NOT NULL AND date_consultation IS NOT NULL AND statut IN {_ANSWERS}
    GROUP BY ALL),
steps AS (
    SELECT *, lead(level) OVER in_order AS next_level, lead(day) OVER in_order - day AS gap
    FROM daily WINDOW in_order AS (PARTITION BY cle_bdf ORDER BY day))
SELECT {_ANSWERS}[level] AS from_statut, {_ANSWERS}[next_level] AS to_statut,
       count(*) AS n_transitions, count(DISTINCT cle_bdf) AS n_clients, avg(gap) AS avg_gap_days,
       next_level < level AS backwards
FROM steps WHERE next_level IS NOT NULL GROUP BY level, next_level
"""

KNOWN_CLIENT_SHARE = """
WITH looked_up AS (SELECT cle_bdf, min(file_date) AS first_lookup FROM consultation GROUP BY ALL),
registered AS (SELECT cle_bdf, min(file_date) AS first_event FROM inscription GROUP BY ALL),
lookups AS (
    SELECT *, (first_lookup < file_date OR first_event <= file_date) IS TRUE AS known
    FROM consultation LEFT JOIN looked_up USING (cle_bdf) LEFT JOIN registered USING (cle_bdf))
SELECT file_date, count(*) AS n_lookups, count(*) FILTER (known) AS n_known,
       count(DISTINCT cle_bdf) FILTER (NOT known) AS n_new_clients,
       n_known / n_lookups AS known_share
FROM lookups GROUP BY file_date
"""

LOOKUP_ACTIVITY_ROLLUP = f"""
SELECT coalesce(m, 'ALL') AS month, coalesce(a, 'ALL') AS answer,
       count(*) AS n_lookups, count(DISTINCT cle_bdf) AS n_clients
FROM (SELECT cle_bdf, strftime(file_date, '%Y-%m') AS m,
             if(statut IN {_ANSWERS}, statut, 'OTHER') AS a
      FROM consultation)
GROUP BY CUBE (m, a)
"""

FILING_LAG_REPORT = """
SELECT feed, file_date, count(*) FILTER (own = file_date) AS n_on_time,
       count(*) FILTER (own < file_date) AS n_late, count(*) FILTER (own > file_date) AS n_early,
       count(*) FILTER (own IS NULL) AS n_undated,
       (max(file_date - own) FILTER (own < file_date))::INT AS max_lag_days
FROM (SELECT 'consultation' AS feed, file_date, date_consultation AS own FROM consultation
      UNION ALL SELECT 'radiation', file_date, date_radiation FROM radiation
      UNION ALL SELECT 'inscription', file_date,
                       if(statut = 'INSCRIT', date_inscription, date_surveillance) FROM inscription)
GROUP BY ALL
"""

UNUSUAL_DAYS = f"""
WITH {STACKED},
calendar AS (SELECT {days("min(file_date)", "max(file_date)")} AS file_date FROM stacked),
sizes AS (
    SELECT feed, file_date, count(stacked.feed) AS n_rows
    FROM (SELECT * FROM calendar, {FEED_NAMES}) LEFT JOIN stacked USING (feed, file_date)
    GROUP BY ALL),
compared AS (
    SELECT *, (SELECT if(count(*) = 5, median(n_rows), NULL)::BIGINT FROM sizes e
               WHERE e.feed = s.feed
                 AND s.file_date - e.file_date IN (7, 14, 21, 28, 35)) AS baseline
    FROM sizes s)
SELECT *, CASE WHEN baseline IS NULL THEN 'no_baseline' WHEN n_rows < baseline / 2 THEN 'low'
               WHEN n_rows > baseline * 2 THEN 'high' ELSE 'normal' END AS verdict
FROM compared
"""

FEED_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count(v) AS n_null, count(DISTINCT v) AS n_distinct,
           min(v) AS min_value, max(v) AS max_value, max(length(v))::INT AS max_length
    FROM (SELECT {column}::VARCHAR AS v FROM {feed})
    """ for feed in FEEDS for column in table_columns(feed))
