-- uses: datasets/strict_verdicts
-- uses: quality/check_cells_by_rules
SELECT
    spec_name, feed,
    count(*) FILTER (today AND fails IS NULL) AS still_accepted,
    count(*) FILTER (NOT today AND fails IS NULL) AS newly_accepted,
    count(*) FILTER (today AND fails) AS newly_rejected,
    count(*) FILTER (NOT today AND fails) AS still_rejected
FROM (SELECT DISTINCT record_id, feed, error_reason = '' AS today FROM strict_verdicts)
JOIN (SELECT DISTINCT spec_name FROM field_rules) ON true
LEFT JOIN (SELECT DISTINCT record_id, spec_name, true AS fails FROM check_cells_by_rules)
    USING (record_id, spec_name)
GROUP BY spec_name, feed
