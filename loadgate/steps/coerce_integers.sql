-- uses: datasets/strict_verdicts
SELECT record_id,
    COLUMNS('^v_(rank_num|release_year|runtime_minutes|votes|metascore)$')::INTEGER AS "\1"
FROM strict_verdicts
WHERE (i_rank_num = '' OR TRY_CAST(v_rank_num AS INTEGER) IS NOT NULL)
    AND (i_release_year = '' OR TRY_CAST(v_release_year AS INTEGER) IS NOT NULL)
    AND (i_runtime_minutes = '' OR TRY_CAST(v_runtime_minutes AS INTEGER) IS NOT NULL)
    AND (i_votes = '' OR TRY_CAST(v_votes AS INTEGER) IS NOT NULL)
    AND (i_metascore = '' OR TRY_CAST(v_metascore AS INTEGER) IS NOT NULL)
