-- uses: datasets/strict_verdicts
SELECT record_id, source_file, if(error_reason = '', 'clean', 'reject') AS target
FROM strict_verdicts
