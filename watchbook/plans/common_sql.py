"""DuckDB SQL fragments shared by the queries in the ``*_sql`` modules."""

IS_WATCH = "(statut = 'SURVEILLANCE' AND date_surveillance IS NOT NULL)"
IS_LISTING = "(statut = 'INSCRIT' AND date_inscription IS NOT NULL)"
FEED_NAMES = (
    "(VALUES ('consultation'), ('inscription'), ('radiation')) AS feed_names(feed)"
)

EVENTS = f"""
watches AS (SELECT * FROM inscription WHERE {IS_WATCH}),
listings AS (SELECT * FROM inscription WHERE {IS_LISTING})"""

STACKED = """
stacked AS (
    SELECT feed, file_date, cle_bdf, statut, type_incident,
           date_consultation, date_surveillance, date_inscription, date_radiation
    FROM (SELECT 'consultation' AS feed, * FROM consultation
          UNION ALL BY NAME SELECT 'inscription' AS feed, * FROM inscription
          UNION ALL BY NAME SELECT 'radiation' AS feed, * FROM radiation))"""


def bucket(salt: str, modulus: int, byte_order: str = "big") -> str:
    """Build SQL for the salted MD5 of ``cle_bdf`` modulo ``modulus``, computed byte by byte."""
    exponents = range(15, -1, -1) if byte_order == "big" else range(16)
    weights = [pow(256, exponent, modulus) for exponent in exponents]
    byte_sql = f"('0x' || substr(md5('{salt}' || cle_bdf), 2 * i - 1, 2))::BIGINT"
    return f"(list_sum(list_transform({weights}, lambda w, i: w * {byte_sql})) % {modulus})::INT"


def promotion_delay(byte_order: str = "big") -> str:
    """Build SQL for the number of days between a client's watch and its promotion."""
    return f"(31 + {bucket('pay:', 7, byte_order)})"


def delisting_delay(byte_order: str = "big") -> str:
    """Build SQL for the number of days between a client's listing and delisting."""
    return f"(18 + {bucket('radd:', 7, byte_order)})"


def will_delist(byte_order: str = "big") -> str:
    """Build a SQL predicate for whether a client's listings are eventually delisted."""
    return f"({bucket('radp:', 10000, byte_order)} < 7000)"


def days(start_date: str, end_date: str) -> str:
    """Build a SELECT expression with one row per day between two date expressions, inclusive."""
    return f"unnest(generate_series({start_date}, {end_date}, INTERVAL 1 DAY))::DATE"


def answers(requests: str, events: str, join_condition: str = "true") -> str:
    """Build SQL for each request's point-in-time status by joining it to all its key's events."""
    return f"""
    SELECT * EXCLUDE (listing, watch),
           CASE WHEN listing IS NOT NULL THEN 'INSCRIT'
                WHEN watch IS NOT NULL THEN 'SURVEILLANCE' ELSE 'NON_INSCRIT' END AS statut,
           if(listing IS NULL, watch, nullif(listing[2], DATE '-infinity')) AS date_surveillance,
           listing[1] AS date_inscription
    FROM (
        SELECT q.*,
               max([e.date_inscription, coalesce(e.date_surveillance, DATE '-infinity')]) FILTER (
                   e.statut = 'INSCRIT' AND e.date_inscription <= q.date_consultation
               ) AS listing,
               max(e.date_surveillance) FILTER (
                   e.statut = 'SURVEILLANCE' AND e.date_surveillance <= q.date_consultation
               ) AS watch
        FROM {requests} q LEFT JOIN {events} e ON e.cle_bdf = q.cle_bdf AND {join_condition}
        GROUP BY ALL)"""


def state_as_of_sql(requests: str) -> str:
    """Build SQL for the client's ``state`` as of each request's ``day``, including delistings."""
    return f"""
    SELECT * EXCLUDE (watch, listing, ended),
           CASE WHEN ended IS NOT NULL THEN 'RADIE' WHEN listing IS NOT NULL THEN 'INSCRIT'
                WHEN watch IS NOT NULL THEN 'SURVEILLANCE' ELSE 'NON_INSCRIT' END AS state,
           coalesce(ended, listing, watch) AS state_since
    FROM (
        SELECT l.*, min(r.date_radiation) FILTER (r.date_radiation <= l.day) AS ended
        FROM (SELECT q.*,
                     max(date_surveillance) FILTER (
                         statut = 'SURVEILLANCE' AND date_surveillance <= q.day) AS watch,
                     max(date_inscription) FILTER (
                         statut = 'INSCRIT' AND date_inscription <= q.day) AS listing
              FROM {requests} q LEFT JOIN inscription e ON e.cle_bdf = q.cle_bdf
              GROUP BY ALL) l
        LEFT JOIN radiation r ON r.cle_bdf = l.cle_bdf AND r.date_inscription = l.listing
        GROUP BY ALL)"""


def _csv_field_sql(column: str) -> str:
    text = f"coalesce({column}::VARCHAR, '')"
    quoted = f"""'"' || replace({text}, '"', '""') || '"'"""
    return f"""if(regexp_matches({text}, '[,"\\r\\n]'), {quoted}, {text})"""


_HEADERS = {
    "consultation": "cle_bdf,date_consultation,statut,date_surveillance,date_inscription",
    "inscription": "cle_bdf,statut,type_incident,date_surveillance,date_inscription",
    "radiation": "cle_bdf,date_inscription,date_radiation,type_incident",
}


def _case_by_feed(header_to_sql) -> str:
    branches = (
        f"WHEN '{feed}' THEN {header_to_sql(header)}"
        for feed, header in _HEADERS.items()
    )
    return f"(CASE feed {' '.join(branches)} END)"


CSV_HEADER = _case_by_feed(lambda header: f"'{header}'")
CSV_LINE = _case_by_feed(
    lambda header: f"concat_ws(',', {', '.join(map(_csv_field_sql, header.split(',')))})"
)
