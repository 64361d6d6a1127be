-- uses: datasets/lenient_verdicts
SELECT
    v_rank_num AS rank_num,
    trim(nullif(COLUMNS('^(title|genre|description|director|actors)$'), ''), ' ') AS "\1",
    v_release_year AS release_year, v_runtime_minutes AS runtime_minutes, v_rating AS rating,
    v_votes AS votes, v_revenue_millions AS revenue_millions, v_metascore AS metascore
FROM lenient_verdicts
WHERE error_reason = ''
