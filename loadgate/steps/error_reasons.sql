-- uses: steps/both_verdicts
SELECT record_id, by_strict.error_reason AS strict_reason, by_lenient.error_reason AS lenient_reason
FROM both_verdicts
