-- The rows that the strict rules accept, typed.
-- uses: datasets/strict_verdicts
SELECT
    record_id, source_file, feed, captured_at, arrived_at,
    v_rank_num::INTEGER AS rank_num, v_title AS title, v_genre AS genre,
    v_description AS description, v_director AS director, v_actors AS actors,
    v_release_year::INTEGER AS release_year, v_runtime_minutes::INTEGER AS runtime_minutes,
    v_rating AS rating, v_votes::INTEGER AS votes, v_revenue_millions AS revenue_millions,
    v_metascore::DOUBLE AS metascore
FROM strict_verdicts
WHERE error_reason = ''
