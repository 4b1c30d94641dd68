"""DuckDB reference queries used by the tests to verify the listing reports."""

_LISTING_CTES = """
listed AS (SELECT DISTINCT * FROM store_listings),
latest AS (SELECT * FROM listed QUALIFY listed_at = max(listed_at) OVER (PARTITION BY container))"""


def bytes_to_mib_sql(bytes_expr: str) -> str:
    """Build SQL that converts bytes to MiB, rounding half to even to one decimal place with integer arithmetic."""
    tenths = f"(({bytes_expr})::HUGEINT * 10 // 1048576)"
    remainder = f"(({bytes_expr})::HUGEINT * 10 % 1048576)"
    return f"({tenths} + ({remainder} > 524288 OR {remainder} = 524288 AND {tenths} % 2 = 1)::INT)::DOUBLE / 10"


LISTED_SIZES = f"""
WITH {_LISTING_CTES}
SELECT container, object_key, listed_at, size_bytes, {bytes_to_mib_sql("size_bytes")} AS size_mib FROM listed"""

CONTAINER_TOTALS = f"""
WITH {_LISTING_CTES}
SELECT container, count(object_key) AS file_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       {bytes_to_mib_sql("total_bytes")} AS total_mib
FROM store_containers LEFT JOIN latest USING (container) GROUP BY container"""

LATEST_LISTING_TOTALS = f"""
WITH {_LISTING_CTES},
seen AS (SELECT container, count(DISTINCT listed_at) AS listings FROM listed GROUP BY container)
SELECT container, listings, listed_at, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       {bytes_to_mib_sql("total_bytes")} AS total_mib
FROM latest JOIN seen USING (container) GROUP BY container, listings, listed_at"""

DATASET_READINESS = f"""
WITH {_LISTING_CTES}
SELECT c.container, d.size_bytes AS data_bytes, m.size_bytes AS mapping_bytes,
       CASE WHEN d.size_bytes > 0 AND m.size_bytes > 0 THEN 'ready'
            WHEN coalesce(d.size_bytes, m.size_bytes) IS NULL THEN 'absent' ELSE 'incomplete' END AS status
FROM store_containers c
LEFT JOIN latest d ON d.container = c.container AND d.object_key = 'raw-data/diabetic_data.csv'
LEFT JOIN latest m ON m.container = c.container AND m.object_key = 'raw-data/IDS_mapping.csv'"""

FOLDER_USAGE = f"""
WITH {_LISTING_CTES},
cuts AS (SELECT *, unnest(range(length(object_key) + 1)) AS cut FROM latest),
placed AS (SELECT *, left(object_key, cut) AS folder, substr(object_key, cut + 1) AS rest FROM cuts)
SELECT container, folder, (length(folder) - length(replace(folder, '/', '')))::INT AS depth,
       count(*) AS file_count, count(*) FILTER (NOT contains(rest, '/')) AS direct_files,
       sum(size_bytes)::BIGINT AS total_bytes, {bytes_to_mib_sql("total_bytes")} AS total_mib
FROM placed WHERE folder = '' OR suffix(folder, '/') GROUP BY container, folder"""

LARGEST_OBJECTS = f"""
WITH {_LISTING_CTES}
SELECT container,
       row_number() OVER (PARTITION BY container ORDER BY size_bytes DESC, object_key)::INT AS size_rank,
       object_key, size_bytes, {bytes_to_mib_sql("size_bytes")} AS size_mib,
       size_bytes / nullif(sum(size_bytes) OVER (PARTITION BY container), 0) AS share
FROM latest QUALIFY size_rank <= 10"""

LISTING_CHANGES = f"""
WITH {_LISTING_CTES},
times AS (SELECT DISTINCT container, listed_at FROM listed),
steps AS (
    SELECT *, lag(listed_at) OVER (PARTITION BY container ORDER BY listed_at) AS previous_listed_at
    FROM times QUALIFY previous_listed_at IS NOT NULL),
later AS (SELECT * FROM steps JOIN listed USING (container, listed_at)),
earlier AS (
    SELECT s.*, object_key, size_bytes, modified_at
    FROM steps s JOIN listed l ON l.container = s.container AND l.listed_at = s.previous_listed_at)
SELECT container, listed_at, object_key, previous_listed_at,
       CASE WHEN e.size_bytes IS NULL THEN 'added' WHEN l.size_bytes IS NULL THEN 'removed'
            WHEN e.size_bytes <> l.size_bytes THEN 'resized' ELSE 'rewritten' END AS change,
       e.size_bytes AS old_bytes, l.size_bytes AS new_bytes
FROM earlier e FULL JOIN later l USING (container, listed_at, object_key, previous_listed_at)
WHERE e.size_bytes IS DISTINCT FROM l.size_bytes OR e.modified_at <> l.modified_at"""

CONTAINER_GROWTH = f"""
WITH {_LISTING_CTES},
totals AS (
    SELECT container, listed_at, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
           coalesce(sum(size_bytes) FILTER (prefix(object_key, 'raw-data/')), 0)::BIGINT AS raw_bytes
    FROM listed GROUP BY container, listed_at)
SELECT *, file_count - lag(file_count) OVER w AS files_change,
       total_bytes - lag(total_bytes) OVER w AS bytes_change,
       bytes_change / ((epoch_us(listed_at) - epoch_us(lag(listed_at) OVER w)) / 86400e6) AS bytes_per_day
FROM totals WINDOW w AS (PARTITION BY container ORDER BY listed_at)"""

SORTED_SIZES_BY_TOP_FOLDER = f"""
WITH {_LISTING_CTES}
SELECT regexp_extract(object_key, '^[^/]*/') AS top_folder, list(size_bytes ORDER BY size_bytes) AS sizes
FROM latest GROUP BY top_folder"""
