-- Each film's last valid record, and the number of its valid rows.
-- uses: datasets/strict_clean
SELECT * EXCLUDE (record_id, source_file, feed, captured_at, arrived_at), record_id, captured_at,
    count(*) OVER (PARTITION BY title, release_year) AS rows_seen
FROM strict_clean
QUALIFY row_number() OVER (
    PARTITION BY title, release_year ORDER BY captured_at DESC NULLS LAST, record_id DESC) = 1
