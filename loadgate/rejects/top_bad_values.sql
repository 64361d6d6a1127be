-- uses: datasets/strict_failures
WITH counts AS (
    SELECT message, coalesce(cell, '') AS cell, count(DISTINCT record_id) AS records,
        count(DISTINCT feed) AS feed_count
    FROM strict_failures GROUP BY ALL
)
SELECT message,
    (row_number() OVER (PARTITION BY message ORDER BY records DESC, cell))::INTEGER AS place,
    cell, records, feed_count
FROM counts
QUALIFY place <= 10
