-- uses: steps/both_verdicts
SELECT record_id, by_strict.rank_num AS cell,
    by_strict.m_rank_num AS strict_message,
    by_lenient.m_rank_num AS lenient_message
FROM both_verdicts
