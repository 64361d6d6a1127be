-- Each delivered row's strict and lenient verdict, as two structs.
-- uses: datasets/strict_verdicts
-- uses: datasets/lenient_verdicts
SELECT s.record_id, s AS by_strict, l AS by_lenient
FROM strict_verdicts AS s
JOIN (SELECT DISTINCT * FROM lenient_verdicts) AS l ON l.record_id = s.record_id
