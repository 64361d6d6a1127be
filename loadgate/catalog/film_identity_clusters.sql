-- uses: catalog/film_catalog
-- uses: catalog/similar_titles
WITH RECURSIVE links AS MATERIALIZED (
    SELECT title_a, year_a, title_b, year_b FROM similar_titles
    UNION ALL
    SELECT title_b, year_b, title_a, year_a FROM similar_titles
), reached AS (
    SELECT title, release_year, title AS title_a, release_year AS year_a FROM film_catalog
    UNION
    SELECT title, release_year, title_b, year_b FROM reached JOIN links USING (title_a, year_a)
)
SELECT film.title, film.release_year, film.staged_rows,
    other.title AS canonical_title, other.release_year AS canonical_year,
    count(*) OVER (PARTITION BY film.title, film.release_year) AS cluster_size
FROM reached
JOIN film_catalog AS film USING (title, release_year)
JOIN film_catalog AS other ON other.title = title_a AND other.release_year = year_a
QUALIFY row_number() OVER (
    PARTITION BY film.title, film.release_year
    ORDER BY other.staged_rows DESC, other.title, other.release_year
) = 1
