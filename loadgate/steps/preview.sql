-- uses: datasets/lenient_verdicts
SELECT
    if(error_reason = '', 'clean', 'reject') AS target,
    record_id, trim(nullif(title, ''), ' ') AS title, error_reason,
    (row_number() OVER (PARTITION BY error_reason = '' ORDER BY record_id))::INTEGER AS place
FROM lenient_verdicts
QUALIFY place <= 5
