-- uses: datasets/strict_clean
WITH marked AS (
    SELECT *, [rating, revenue_millions, metascore] IS DISTINCT FROM lag(
        [rating, revenue_millions, metascore]
    ) OVER (PARTITION BY feed, title, release_year ORDER BY captured_at, record_id) AS opens
    FROM (SELECT DISTINCT * FROM strict_clean WHERE captured_at IS NOT NULL)
), numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER (
        PARTITION BY feed, title, release_year ORDER BY captured_at, record_id
    ))::INTEGER AS version_no
    FROM marked
)
SELECT feed, title, release_year, version_no, rating, revenue_millions, metascore,
    min(captured_at) AS valid_from,
    lead(min(captured_at)) OVER (PARTITION BY feed, title, release_year ORDER BY version_no)
        AS valid_to,
    count(*) AS records
FROM numbered
GROUP BY feed, title, release_year, version_no, rating, revenue_millions, metascore
