-- uses: steps/both_verdicts
SELECT record_id, by_strict.metascore AS cell,
    by_strict.m_metascore AS strict_message,
    by_lenient.m_metascore AS lenient_message
FROM both_verdicts
