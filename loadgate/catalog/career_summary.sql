-- uses: catalog/split_credits
SELECT
    credit_kind, credit_name, count(*) AS films,
    min(release_year) AS first_year, max(release_year) AS last_year,
    avg(rating) FILTER (isfinite(rating)) AS mean_rating,
    sum(revenue_millions) FILTER (isfinite(revenue_millions)) AS total_revenue,
    first(title ORDER BY rating DESC, title) FILTER (isfinite(rating)) AS best_title
FROM split_credits JOIN film_catalog USING (title, release_year)
WHERE credit_kind <> 'genre'
GROUP BY credit_kind, credit_name
