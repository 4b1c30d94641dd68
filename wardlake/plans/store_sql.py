"""DuckDB reference queries that compute the expected results of the store jobs for tests."""

from wardlake.plans.listings_sql import bytes_to_mib_sql

INVALID_CONTAINER = "(container IN ('', '.', '..') OR contains(container, '/'))"

_LATEST_UPLOADS_CTE = """
winners AS (
    SELECT *, count(*) OVER (PARTITION BY container, object_key) AS uploads
    FROM (SELECT DISTINCT * FROM pending_uploads)
    QUALIFY row_number() OVER (PARTITION BY container, object_key ORDER BY source_id DESC, entry_index DESC) = 1)"""

WRITE_RECEIPTS = f"""
WITH {_LATEST_UPLOADS_CTE},
judged AS (
    SELECT *, CASE WHEN {INVALID_CONTAINER} THEN 'container'
                   WHEN prefix(object_key, '/') OR '..' IN string_split(object_key, '/') THEN 'write' END AS error
    FROM winners)
SELECT container, object_key, source_id, IF(error IS NULL, octet_length(content), NULL) AS size_bytes,
       IF(error IS NULL, md5(content), NULL) AS md5, error
FROM judged"""

MERGED_OBJECTS = f"""
WITH {_LATEST_UPLOADS_CTE}
SELECT container, object_key,
       CASE WHEN w.content IS NULL THEN 'kept' WHEN s.content IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
       source_id, entry_index, octet_length(coalesce(w.content, s.content)) AS size_bytes,
       md5(coalesce(w.content, s.content)) AS md5
FROM stored_objects s FULL JOIN winners w USING (container, object_key)"""

OBJECTS_WITH_UPLOAD_COUNTS = f"""
WITH {_LATEST_UPLOADS_CTE}
SELECT container, object_key, source_id, entry_index, coalesce(uploads, 0) AS uploads,
       md5(coalesce(w.content, s.content)) AS md5
FROM stored_objects s FULL JOIN winners w USING (container, object_key)"""

OBJECT_SIZES = "SELECT container, object_key, octet_length(content) AS size_bytes FROM stored_objects"

STORE_REPORT = f"""
WITH sizes AS ({OBJECT_SIZES}),
lines AS (
    SELECT container, object_key, 1::BIGINT AS file_count, size_bytes FROM sizes
    UNION ALL
    SELECT container, NULL, count(object_key), coalesce(sum(size_bytes), 0)::BIGINT
    FROM sizes FULL JOIN store_containers USING (container) GROUP BY container)
SELECT *, {bytes_to_mib_sql("size_bytes")} AS size_mib FROM lines"""

REDUNDANT_CONTENTS = """
SELECT sha256(content) AS sha256, octet_length(content) AS size_bytes, count(*) AS copies,
       count(DISTINCT container) AS containers, size_bytes * (copies - 1) AS redundant_bytes,
       first(container ORDER BY container, object_key) AS first_container,
       first(object_key ORDER BY container, object_key) AS first_key
FROM stored_objects WHERE octet_length(content) > 0 GROUP BY content HAVING copies > 1"""
