-- uses: steps/both_verdicts
SELECT record_id, by_strict.revenue_millions AS cell,
    by_strict.m_revenue_millions AS strict_message,
    by_lenient.m_revenue_millions AS lenient_message
FROM both_verdicts
