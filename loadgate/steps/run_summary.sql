-- uses: datasets/strict_verdicts
SELECT
    count(*) AS rows_read,
    count(*) FILTER (error_reason = '') AS rows_inserted,
    count(*) FILTER (error_reason <> '') AS rows_rejected
FROM strict_verdicts
