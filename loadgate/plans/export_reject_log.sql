-- uses: datasets/strict_verdicts
SELECT source_file,
    coalesce(COLUMNS('^(rank_num|title|release_year|rating|votes)$'), '') AS "\1", error_reason
FROM strict_verdicts
WHERE error_reason <> ''
