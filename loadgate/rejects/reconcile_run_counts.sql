WITH reported AS (
    SELECT source_file, count(*) AS runs, count(*) - count(finished_at) AS stopped_runs,
        count(finished_at) FILTER ((rows_read = rows_inserted + rows_rejected) IS NOT TRUE)
            AS unbalanced_runs,
        (sum(rows_rejected) FILTER (finished_at IS NOT NULL))::BIGINT AS reported_rejects
    FROM load_runs GROUP BY source_file
), stored AS (
    SELECT coalesce(source_file, '') AS source_file, count(*) AS stored_rejects
    FROM stg_rejects GROUP BY ALL
), files AS (
    SELECT source_file, coalesce(COLUMNS('^(.*runs|.*rejects)$'), 0) AS "\1"
    FROM reported FULL JOIN stored USING (source_file)
)
SELECT *,
    CASE WHEN runs = 0 THEN 'no_run'
        WHEN stored_rejects < reported_rejects THEN 'short'
        WHEN stored_rejects > reported_rejects THEN 'surplus'
        ELSE 'ok' END AS status
FROM files
