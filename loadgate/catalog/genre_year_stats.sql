-- uses: catalog/split_credits
SELECT
    credit_name AS genre, release_year, count(*) AS films,
    avg(rating) FILTER (isfinite(rating)) AS mean_rating,
    sum(rating * votes) FILTER (isfinite(rating) AND votes > 0)
        / sum(votes) FILTER (isfinite(rating) AND votes > 0) AS vote_weighted_rating,
    avg(metascore) FILTER (isfinite(metascore)) AS mean_metascore,
    sum(revenue_millions) FILTER (isfinite(revenue_millions)) AS total_revenue,
    avg(abs(metascore / 10 - rating)) FILTER (isfinite(metascore) AND isfinite(rating))
        AS critic_gap
FROM split_credits JOIN film_catalog USING (title, release_year)
WHERE credit_kind = 'genre'
GROUP BY credit_name, release_year
