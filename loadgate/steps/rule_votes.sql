-- uses: steps/both_verdicts
SELECT record_id, by_strict.votes AS cell,
    by_strict.m_votes AS strict_message,
    by_lenient.m_votes AS lenient_message
FROM both_verdicts
