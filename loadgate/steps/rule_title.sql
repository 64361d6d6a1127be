-- uses: steps/both_verdicts
SELECT record_id, by_strict.title AS cell,
    by_strict.m_title AS strict_message,
    by_lenient.m_title AS lenient_message
FROM both_verdicts
