"""DuckDB reference query used by the tests to verify redirect resolution."""

RESOLVED_REDIRECTS = """
WITH RECURSIVE redirects AS (
    SELECT url, redirect_url FROM origin_responses
    WHERE status_code IN (301, 302, 303, 307, 308) AND redirect_url <> ''),
walk(url, reached, moves) AS (
    SELECT url, url, 0 FROM origin_responses
    UNION ALL
    SELECT w.url, r.redirect_url, moves + 1 FROM walk w JOIN redirects r ON r.url = w.reached WHERE moves <= 30),
ends AS (SELECT url, max(moves) AS moves, arg_max(reached, moves) AS reached FROM walk GROUP BY url)
SELECT e.url,
       CASE WHEN moves > 30 THEN 'too_many' WHEN status_code IS NULL THEN 'no_answer' ELSE 'answered' END AS outcome,
       IF(moves > 30, NULL, moves) AS hops, IF(moves > 30, NULL, reached) AS final_url,
       IF(moves > 30, NULL, status_code) AS status_code
FROM ends e LEFT JOIN origin_responses r ON r.url = e.reached"""
