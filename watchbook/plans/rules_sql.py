"""DuckDB SQL equivalents of the business rule queries."""

from watchbook.plans.audit_sql import FOLDERS
from watchbook.plans.common_sql import EVENTS, IS_LISTING, STACKED
from watchbook.plans.exchange_sql import INGEST_LAKE, INGEST_REJECTIONS


def _build_violation_conditions(
    same_client: str = "e.cle_bdf = t.cle_bdf",
) -> dict[str, dict[str, str]]:
    """Return SQL predicates, keyed by feed and rule, that hold when row ``t`` violates the rule."""
    is_promotion = f"{IS_LISTING} AND type_incident = 'PAIEMENT'"
    in_delay_window = "t.date_inscription - e.date_surveillance BETWEEN 31 AND 37"
    same_listing_date = "e.date_inscription = t.date_inscription"
    return {
        "inscription": {
            "R1": f"{is_promotion} AND NOT EXISTS (FROM watches e WHERE {same_client})",
            "R2": f"{is_promotion} AND NOT EXISTS (FROM watches e WHERE {same_client} AND {in_delay_window})",
            "R3": "statut = 'SURVEILLANCE' AND coalesce(type_incident, '') != 'PAIEMENT'",
        },
        "radiation": {
            "R4": "coalesce(date_radiation <= date_inscription, true)",
            "R5": f"NOT EXISTS (FROM listings e WHERE {same_client})",
            "R6": f"NOT EXISTS (FROM listings e WHERE {same_client} AND {same_listing_date})",
        },
        "consultation": {
            "R7": "date_surveillance > date_consultation",
            "R8": "date_inscription > date_consultation",
            "R9": "statut = 'SURVEILLANCE'"
            " AND NOT (date_surveillance IS NOT NULL AND date_inscription IS NULL)",
            "R10": "statut = 'INSCRIT' AND date_inscription IS NULL",
        },
    }


VIOLATION_CONDITIONS = _build_violation_conditions()
_RULE_IDS = [
    rule_id for conditions in VIOLATION_CONDITIONS.values() for rule_id in conditions
]


def _rule_violations_sql(feed: str, rule_id: str) -> str:
    return f"WITH {EVENTS} SELECT * FROM {feed} t WHERE {VIOLATION_CONDITIONS[feed][rule_id]}"


def _union_violations_sql(conditions: dict[str, dict[str, str]], *feeds: str) -> str:
    return " UNION ALL BY NAME ".join(
        f"SELECT '{rule_id}' AS rule_id, * FROM {feed} t WHERE {condition}"
        for feed in feeds
        for rule_id, condition in conditions[feed].items()
    )


PROMOTION_WITHOUT_WATCH = _rule_violations_sql("inscription", "R1")
PROMOTION_DELAY_VIOLATIONS = _rule_violations_sql("inscription", "R2")
WATCH_TYPE_VIOLATIONS = _rule_violations_sql("inscription", "R3")
DELISTING_ORDER_VIOLATIONS = _rule_violations_sql("radiation", "R4")
ORPHAN_DELISTINGS = _rule_violations_sql("radiation", "R5")
DELISTING_DATE_MISMATCHES = _rule_violations_sql("radiation", "R6")
FUTURE_WATCH_VIOLATIONS = _rule_violations_sql("consultation", "R7")
FUTURE_LISTING_VIOLATIONS = _rule_violations_sql("consultation", "R8")
WATCH_STATUS_VIOLATIONS = _rule_violations_sql("consultation", "R9")
LISTED_STATUS_VIOLATIONS = _rule_violations_sql("consultation", "R10")

INSCRIPTION_RULE_VIOLATIONS = (
    f"WITH {EVENTS} {_union_violations_sql(VIOLATION_CONDITIONS, 'inscription')}"
)
DELISTING_RULE_VIOLATIONS = (
    f"WITH {EVENTS} {_union_violations_sql(VIOLATION_CONDITIONS, 'radiation')}"
)
LOOKUP_RULE_VIOLATIONS = _union_violations_sql(VIOLATION_CONDITIONS, "consultation")

VALIDATE_LAKE = f"""
WITH {EVENTS}
SELECT rule_id, count(file_date) AS n_violations, n_violations = 0 AS passed
FROM (SELECT unnest({_RULE_IDS}) AS rule_id) LEFT JOIN ({_union_violations_sql(VIOLATION_CONDITIONS, *VIOLATION_CONDITIONS)})
USING (rule_id) GROUP BY rule_id
"""

_PER_LAKE_CONDITIONS = _build_violation_conditions(
    "e.lake_id = t.lake_id AND e.cle_bdf = t.cle_bdf"
)

_LOADED = f"""
loaded AS MATERIALIZED ({INGEST_LAKE}),
consultation AS (FROM loaded WHERE feed = 'consultation'),
inscription AS (FROM loaded WHERE feed = 'inscription'),
radiation AS (FROM loaded WHERE feed = 'radiation'),
{EVENTS}"""

LOCATE_RULE_VIOLATIONS = f"""
WITH {_LOADED}
SELECT lake_id, feed, file_name, record_no, rule_id, file_date, cle_bdf, statut, type_incident,
       date_consultation, date_surveillance, date_inscription, date_radiation,
       (SELECT max(e.date_surveillance) FROM watches e
        WHERE v.rule_id = 'R2' AND e.lake_id = v.lake_id AND e.cle_bdf = v.cle_bdf) AS last_watch
FROM ({_union_violations_sql(_PER_LAKE_CONDITIONS, *VIOLATION_CONDITIONS)}) v
"""

VALIDATE_LAKE_FILES = f"""
WITH {FOLDERS}, {_LOADED},
found AS (
    SELECT lake_id, rule_id, feed FROM ({_union_violations_sql(_PER_LAKE_CONDITIONS, *VIOLATION_CONDITIONS)})
    UNION ALL SELECT lake_id, 'structure', feed FROM absent
    UNION ALL SELECT lake_id, 'parse', feed FROM ({INGEST_REJECTIONS}))
SELECT lake_id, rule_id, count(feed) AS n_violations, n_violations = 0 AS passed
FROM (SELECT lake_id, unnest({["structure", "parse", *_RULE_IDS]}) AS rule_id FROM lakes)
LEFT JOIN found USING (lake_id, rule_id)
GROUP BY lake_id, rule_id
"""

_ANY_VIOLATION = " OR ".join(
    f"(feed = '{feed}' AND {condition})"
    for feed in VIOLATION_CONDITIONS
    for condition in VIOLATION_CONDITIONS[feed].values()
)

QUARANTINE_RULE_BREAKERS = f"""
WITH {EVENTS}, {STACKED}
SELECT feed, file_date, count(*) FILTER (NOT bad) AS n_clean, count(*) FILTER (bad) AS n_quarantined
FROM (SELECT feed, file_date, ({_ANY_VIOLATION}) IS TRUE AS bad FROM stacked t) GROUP BY ALL
"""

KEY_FORMAT_AUDIT = f"""
WITH {STACKED},
malformed AS (
    SELECT feed, cle_bdf, count(*) AS n_rows,
           nullif(regexp_extract(upper(regexp_replace(cle_bdf, '[^A-Za-z0-9]', '', 'g')),
                                 '^[A-Z]{{8}}[0-9]{{5}}$'), '') AS repaired_key
    FROM stacked WHERE NOT regexp_full_match(cle_bdf, '[A-Z]{{8}}[0-9]{{5}}')
    GROUP BY feed, cle_bdf)
SELECT *, EXISTS (FROM inscription i WHERE i.cle_bdf = repaired_key) AS in_register FROM malformed
"""
