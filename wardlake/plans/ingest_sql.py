"""DuckDB reference queries used by the tests to verify the request validation and download jobs."""

from wardlake.plans.archives_sql import RESOLVED_REDIRECTS
from wardlake.plans.store_sql import INVALID_CONTAINER

_REQUESTS_CTE = """
requests AS (SELECT source_id, url, coalesce(container, 'patient-data') AS container FROM ingest_requests)"""

_FETCHED_CTES = f"""{_REQUESTS_CTE},
ends AS ({RESOLVED_REDIRECTS}),
fetched AS (
    SELECT source_id, q.url, container, IF(q.url = '', NULL, e.status_code) AS status_code,
           CASE WHEN coalesce(q.url, '') = '' THEN 'missing_url' WHEN e.status_code IS NULL THEN 'transport'
                WHEN e.status_code <> 200 THEN 'http_status' END AS error,
           IF(error IS NULL, octet_length(coalesce(body, ''::BLOB)), NULL) AS size_bytes,
           IF(error IS NULL, md5(coalesce(body, ''::BLOB)), NULL) AS md5
    FROM requests q LEFT JOIN ends e ON e.url = q.url LEFT JOIN origin_responses r ON r.url = e.final_url)"""

DOWNLOADS = f"WITH {_FETCHED_CTES} SELECT * EXCLUDE (url) FROM fetched"

SUCCESSFUL_DOWNLOADS = f"WITH {_FETCHED_CTES} SELECT * EXCLUDE (status_code, error) FROM fetched WHERE error IS NULL"

REQUEST_VALIDATION = f"""
WITH {_REQUESTS_CTE},
runs AS (SELECT *, max(source_id) OVER (PARTITION BY url, container) AS last_run FROM requests)
SELECT source_id, container,
       CASE WHEN coalesce(url, '') = '' THEN 'missing_url'
            WHEN NOT (prefix(lower(url), 'http://') OR prefix(lower(url), 'https://')) THEN 'bad_url'
            WHEN {INVALID_CONTAINER} THEN 'container'
            WHEN last_run > source_id THEN 'superseded' ELSE 'ok' END AS verdict,
       IF(verdict = 'superseded', last_run, NULL) AS superseded_by,
       verdict = 'ok' AND container NOT IN (SELECT container FROM store_containers) AS new_container
FROM runs"""

RETRIES = f"""
WITH {_FETCHED_CTES}
SELECT source_id, url, container, status_code, error, count(*) OVER (PARTITION BY url, container) AS requests
FROM fetched
WHERE (prefix(lower(url), 'http://') OR prefix(lower(url), 'https://')) AND NOT {INVALID_CONTAINER}
  AND (status_code IS NULL OR status_code IN (408, 429, 500, 502, 503, 504))
QUALIFY source_id = max(source_id) OVER (PARTITION BY url, container)"""
