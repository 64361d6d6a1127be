-- uses: datasets/strict_clean
WITH records AS (
    SELECT *,
        feed = 'neogua_boxoffice' AND arrived_at >= TIMESTAMPTZ '2025-04-19 00:00:00+00' AS is_gone,
        rank() OVER (PARTITION BY title, release_year
            ORDER BY captured_at DESC NULLS LAST, record_id DESC) AS place
    FROM strict_clean
)
SELECT
    title, release_year,
    CASE WHEN bool_and(is_gone) THEN 'removed'
        WHEN min_by(is_gone, place) THEN 'reverted' ELSE 'kept' END AS outcome,
    min_by(record_id, place) FILTER (NOT is_gone) AS record_id,
    min_by(rating, place) FILTER (NOT is_gone) AS rating,
    min_by(votes, place) FILTER (NOT is_gone) AS votes,
    min_by(revenue_millions, place) FILTER (NOT is_gone) AS revenue_millions,
    count(*) FILTER (NOT is_gone) AS staged_rows,
    count(*) FILTER (is_gone) AS withdrawn_rows
FROM records
GROUP BY title, release_year
