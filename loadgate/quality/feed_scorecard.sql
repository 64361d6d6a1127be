-- uses: steps/both_verdicts
WITH judged AS (
    SELECT
        record_id, by_strict.feed, by_strict.source_file,
        strftime(make_timestamp(epoch_us(by_strict.arrived_at)), '%Y-%m-%d') AS day,
        by_strict.error_reason <> '' AS fails_strict, by_lenient.error_reason <> '' AS fails_lenient
    FROM both_verdicts
)
SELECT
    ['feed_day', 'feed', NULL, 'total'][grouping(feed, day) + 1] AS grain,
    coalesce(feed, 'all') AS feed,
    coalesce(day, 'all') AS arrival_day,
    count(*) AS rows_read,
    count(*) - count(DISTINCT record_id) AS resent_rows,
    count(DISTINCT source_file) AS files,
    count(*) FILTER (fails_strict) AS strict_rejects,
    count(*) FILTER (fails_lenient) AS lenient_rejects,
    strict_rejects / nullif(rows_read, 0) AS strict_share
FROM judged
GROUP BY ROLLUP (judged.feed, day)
