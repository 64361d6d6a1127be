-- uses: datasets/strict_verdicts
WITH files AS (
    SELECT feed, source_file, min(arrived_at) AS arrived_at, count(*) AS rows_read,
        count(*) FILTER (error_reason <> '') AS rows_rejected
    FROM strict_verdicts
    GROUP BY feed, source_file
)
SELECT
    feed, source_file, rows_read, rows_rejected, rows_rejected / rows_read AS reject_share,
    sum(rows_rejected) OVER recent / sum(rows_read) OVER recent AS baseline_share,
    coalesce(rows_read >= 20 AND reject_share > 2 * baseline_share, false) AS is_spike
FROM files
WINDOW recent AS (
    PARTITION BY feed ORDER BY arrived_at, source_file ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
