-- uses: steps/both_verdicts
SELECT record_id, by_strict.rating AS cell,
    by_strict.m_rating AS strict_message,
    by_lenient.m_rating AS lenient_message
FROM both_verdicts
