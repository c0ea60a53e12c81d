"""DuckDB SQL for file tracking queries."""

from shelfline.queries.common_sql import DATE_PATTERN, parse_file_name_date
from shelfline.queries.raw_files_sql import INBOX
from shelfline.queries.runs_sql import INBOX_DAYS

_LOADED_FILE_NAMES = """(
    SELECT 'orders' AS feed, source_file AS file_name FROM pos_orders
    UNION SELECT 'stock', source_file FROM stock_snapshots
)"""

SOURCE_FILE_COUNTS = f"""
SELECT feed, business_date, count(*) AS file_count, count(*) FILTER (content = '') AS empty_files,
       sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS last_modified
FROM {INBOX} WHERE checked GROUP BY ALL
"""

LANDED_FILES = f"""
SELECT feed, file_name, business_date, if(business_date IS NULL, 'SKIPPED', 'LANDED') AS status,
       if(business_date IS NULL, NULL, size_bytes) AS landed_bytes
FROM {INBOX}
"""

ARCHIVE_LISTING = f"""{INBOX_DAYS}, processed AS (
    SELECT feed, file_name, size_bytes FROM files
    SEMI JOIN (FROM days WHERE complete AND errors = 0) USING (business_date) WHERE regular
)
SELECT feed, file_name, {parse_file_name_date("file_name")} AS business_date,
       coalesce(processed.size_bytes, listed.size_bytes) AS size_bytes,
       CASE WHEN processed.size_bytes IS NULL THEN 'KEPT' WHEN archived_at IS NULL THEN 'ADDED'
            ELSE 'REPLACED' END AS action
FROM archived_files listed FULL JOIN processed USING (feed, file_name)
"""

PENDING_FILES = f"""
SELECT feed, file_name, business_date, if(archived_at IS NULL, 'NEW', 'CHANGED') AS reason,
       waiting.size_bytes, listed.size_bytes AS archived_bytes
FROM {INBOX} waiting LEFT JOIN archived_files listed USING (feed, file_name)
WHERE regular AND waiting.size_bytes IS DISTINCT FROM listed.size_bytes
"""

MISNAMED_FILES = f"""
SELECT feed, file_name,
       CASE WHEN NOT checked THEN 'WRONG_EXTENSION' WHEN business_date IS NULL THEN 'NO_DATE'
            ELSE 'IRREGULAR_NAME' END AS reason,
       [day FOR day IN [try_strptime(replace(text, '-', ''), '%Y%m%d')::DATE FOR text IN texts]
        IF day IS NOT NULL][-1] AS likely_date,
       size_bytes
FROM (SELECT *, regexp_extract_all(regexp_replace(file_name, '[^0-9-]', ' ', 'g'),
                                   '\\b({DATE_PATTERN}|[0-9]{{8}})\\b') AS texts
      FROM {INBOX} WHERE NOT regular)
"""

MISSING_DAILY_FILES = f"""
WITH delivered AS (
    SELECT feed, array_to_string(string_split(file_name, '_')[1:2], '_') AS file_prefix,
           {parse_file_name_date("file_name")} AS business_date
    FROM ({_LOADED_FILE_NAMES} UNION SELECT feed, file_name FROM {INBOX})
    WHERE ends_with(file_name, if(feed = 'orders', '.json', '.csv'))
), calendar AS (
    SELECT generate_series(min(business_date), max(business_date), INTERVAL 1 DAY) FROM delivered
)
SELECT business_date, file_prefix, feed, source_id
FROM (SELECT *, unnest((FROM calendar))::DATE AS business_date FROM feed_sources)
ANTI JOIN delivered USING (feed, file_prefix, business_date)
"""

ARCHIVE_RECONCILIATION = f"""
SELECT feed, {parse_file_name_date("file_name")} AS business_date,
       count(loaded.feed) AS loaded_count, count(size_bytes) AS archived_count,
       count(*) - count(size_bytes) AS not_archived, count(*) - count(loaded.feed) AS not_loaded,
       coalesce(sum(size_bytes), 0)::BIGINT AS archived_bytes
FROM {_LOADED_FILE_NAMES} loaded FULL JOIN archived_files USING (feed, file_name)
GROUP BY 1, 2
"""
