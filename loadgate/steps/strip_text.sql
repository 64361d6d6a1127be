-- uses: datasets/strict_verdicts
SELECT record_id, COLUMNS('^v_(title|genre|description|director|actors)$') AS "\1"
FROM strict_verdicts
