-- uses: steps/both_verdicts
SELECT record_id, by_strict.runtime_minutes AS cell,
    by_strict.m_runtime_minutes AS strict_message,
    by_lenient.m_runtime_minutes AS lenient_message
FROM both_verdicts
