-- uses: rejects/unpack_reject_payloads
WITH stored AS (
    SELECT source_file, rank_num, title, release_year, rating, votes, error_reason
    FROM stg_rejects JOIN unpack_reject_payloads USING (reject_id)
), sides AS (
    SELECT coalesce(COLUMNS(*), '') AS "\0", 'log' AS side FROM reject_log
    UNION ALL
    SELECT coalesce(COLUMNS(*), ''), 'table' FROM stored
)
SELECT source_file, rank_num, title, release_year, rating, votes, error_reason,
    count(*) FILTER (side = 'log') AS log_rows, count(*) FILTER (side = 'table') AS table_rows
FROM sides
GROUP BY ALL
HAVING log_rows <> table_rows
