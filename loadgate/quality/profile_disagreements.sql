-- uses: datasets/strict_verdicts
-- uses: datasets/lenient_verdicts
SELECT DISTINCT
    record_id, s.feed, s.source_file,
    if(s.error_reason = '', 'strict', 'lenient') AS accepted_by,
    if(s.error_reason = '', l.error_reason, s.error_reason) AS error_reason
FROM strict_verdicts AS s
JOIN (SELECT DISTINCT record_id, error_reason FROM lenient_verdicts) AS l USING (record_id)
WHERE (s.error_reason = '') <> (l.error_reason = '')
