WITH records AS (
    SELECT DISTINCT record_id, feed, arrived_at,
        floor((epoch_us(arrived_at) - epoch_us(captured_at)) / 1e6)::BIGINT AS delay
    FROM raw_movies
)
SELECT
    feed,
    count(record_id) AS records,
    count(record_id) - count(delay) AS undated,
    count(*) FILTER (delay < 0) AS ahead,
    count(*) FILTER (delay > 86400) AS late,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay,
    list(delay ORDER BY delay NULLS LAST)[(19 * count(delay) + 19) // 20] AS p95_delay,
    max(delay) AS max_delay,
    max(arrived_at) AS last_arrival
FROM records FULL JOIN feeds USING (feed)
GROUP BY feed
