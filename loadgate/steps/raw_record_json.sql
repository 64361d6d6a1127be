-- uses: steps/both_verdicts
SELECT record_id, by_strict.raw_record AS strict_payload, by_lenient.raw_record AS lenient_payload
FROM both_verdicts
