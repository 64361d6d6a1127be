-- uses: steps/both_verdicts
SELECT record_id, by_strict.release_year AS cell,
    by_strict.m_release_year AS strict_message,
    by_lenient.m_release_year AS lenient_message
FROM both_verdicts
