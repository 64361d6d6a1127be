-- uses: catalog/film_catalog
SELECT release_year,
    (row_number() OVER (PARTITION BY release_year ORDER BY rating DESC, votes DESC, title))::INTEGER
        AS place,
    title, director, rating, votes
FROM film_catalog
WHERE isfinite(rating) AND votes >= 1000
QUALIFY place <= 10
