-- Every cell that fails its strict rule, with the message.
-- uses: datasets/strict_verdicts
SELECT record_id, feed, field_name, cell, message
FROM strict_verdicts UNPIVOT INCLUDE NULLS ((cell, message) FOR field_name IN (
    (title, m_title) AS title,
    (rank_num, m_rank_num) AS rank_num,
    (release_year, m_release_year) AS release_year,
    (runtime_minutes, m_runtime_minutes) AS runtime_minutes,
    (rating, m_rating) AS rating,
    (votes, m_votes) AS votes,
    (revenue_millions, m_revenue_millions) AS revenue_millions,
    (metascore, m_metascore) AS metascore
))
WHERE message IS NOT NULL
