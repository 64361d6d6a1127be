-- uses: plans/staged_cells as raw_movies
-- uses: datasets/strict_verdicts
SELECT if(error_reason = '', 'clean', 'reject') AS target, error_reason, staged.*
FROM strict_verdicts
