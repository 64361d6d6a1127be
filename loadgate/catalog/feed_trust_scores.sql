-- uses: datasets/strict_clean
WITH RECURSIVE says AS (
    SELECT feed, title, release_year, rating
    FROM strict_clean
    WHERE NOT isnan(rating)
    QUALIFY row_number() OVER (
        PARTITION BY feed, title, release_year ORDER BY captured_at DESC NULLS LAST, record_id DESC
    ) = 1
), shared AS MATERIALIZED (
    SELECT * FROM says QUALIFY count(*) OVER (PARTITION BY title, release_year) > 1
), scores AS (
    SELECT 0 AS step, feed, count(*) AS claims, 0::DOUBLE AS squared_error, 1::DOUBLE AS weight
    FROM shared GROUP BY feed
    UNION ALL
    SELECT step + 1, feed, count(*), avg(miss * miss), 1 / (avg(miss * miss) + 0.01)
    FROM (
        SELECT step, feed, rating - sum(weight * rating) OVER film / sum(weight) OVER film AS miss
        FROM shared JOIN scores USING (feed)
        WHERE step < 10
        WINDOW film AS (PARTITION BY title, release_year)
    )
    GROUP BY step, feed
)
SELECT * EXCLUDE (step) FROM scores WHERE step = 10
