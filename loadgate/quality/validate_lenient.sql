-- uses: datasets/lenient_verdicts
SELECT record_id, error_reason = '' AS is_valid, error_reason FROM lenient_verdicts
