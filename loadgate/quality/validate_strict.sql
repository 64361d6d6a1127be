-- uses: datasets/strict_verdicts
SELECT record_id, error_reason = '' AS is_valid, error_reason FROM strict_verdicts
