-- uses: steps/both_verdicts
WITH judged AS (
    SELECT by_strict.feed, by_strict.source_file, max_reject_share,
        if(rule_profile = 'lenient', 'lenient', 'strict') AS profile,
        if(profile = 'lenient', by_lenient.error_reason, by_strict.error_reason) <> '' AS is_bad
    FROM both_verdicts LEFT JOIN feeds ON feeds.feed = by_strict.feed
)
SELECT
    feed, source_file, profile AS rule_profile,
    count(*) AS rows_read, count(*) FILTER (is_bad) AS rows_rejected,
    rows_rejected / rows_read AS reject_share,
    coalesce(reject_share > max_reject_share, false) AS is_held,
    if(is_held, 0, rows_read - rows_rejected) AS rows_inserted
FROM judged
GROUP BY feed, source_file, profile, max_reject_share
