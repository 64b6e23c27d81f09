"""DuckDB SQL equivalents of the publishing queries."""

from watchbook.plans.audit_sql import AUDIT_LAKE
from watchbook.plans.rules_sql import VALIDATE_LAKE_FILES

PUBLISH_LAKE = """
SELECT lake_id, folder, file_name,
       CASE WHEN l.content IS NULL THEN 'kept'
            WHEN r.modified_at IS NULL THEN 'added' ELSE 'replaced' END AS action,
       octet_length(coalesce(l.content, r.content)) AS size_bytes,
       md5(coalesce(l.content, r.content)) AS md5
FROM (FROM lake_files WHERE content IS NOT NULL) l
FULL JOIN published_files r USING (lake_id, folder, file_name)
"""

PUBLISH_DRIFT = """
SELECT lake_id, folder, file_name,
       CASE WHEN r.modified_at IS NULL THEN 'only_local'
            WHEN l.modified_at IS NULL THEN 'only_remote'
            WHEN l.content != r.content THEN 'different' ELSE 'unreadable' END AS drift,
       octet_length(l.content) AS local_bytes, octet_length(r.content) AS remote_bytes
FROM lake_files l FULL JOIN published_files r USING (lake_id, folder, file_name)
WHERE (l.content = r.content) IS NOT TRUE
"""

GATED_PUBLISH = f"""
WITH gate AS (
    SELECT lake_id, lake_id NOT IN (SELECT lake_id FROM ({AUDIT_LAKE})) AS audit_passed,
           bool_and(passed) AS rules_passed
    FROM ({VALIDATE_LAKE_FILES}) GROUP BY lake_id),
sent AS (
    FROM lake_files JOIN gate USING (lake_id)
    WHERE audit_passed AND rules_passed AND content IS NOT NULL),
store AS (
    SELECT lake_id, file_name, l.content AS uploaded, coalesce(l.content, r.content) AS content
    FROM sent l FULL JOIN published_files r USING (lake_id, folder, file_name))
SELECT gate.*, count(uploaded) AS n_uploaded, count(file_name) AS n_remote_files,
       coalesce(sum(octet_length(content)), 0)::BIGINT AS remote_bytes
FROM gate LEFT JOIN store USING (lake_id) GROUP BY ALL
"""
