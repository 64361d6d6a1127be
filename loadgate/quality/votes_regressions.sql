-- uses: datasets/strict_clean
SELECT record_id, feed, title, release_year, votes,
    lag(record_id) OVER film AS previous_id, lag(votes) OVER film AS previous_votes
FROM (SELECT DISTINCT * FROM strict_clean WHERE captured_at IS NOT NULL)
WINDOW film AS (PARTITION BY feed, title, release_year ORDER BY captured_at, record_id)
QUALIFY votes < previous_votes
