-- Compares, character by character, all films of about the same year and title length.
WITH films AS (
    SELECT DISTINCT title, release_year,
        translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM stg_movies
    WHERE title IS NOT NULL AND release_year IS NOT NULL
), candidates AS MATERIALIZED (
    SELECT a.title AS title_a, a.release_year AS year_a, b.title AS title_b,
        b.release_year AS year_b, a.folded AS one, b.folded AS two
    FROM films AS a JOIN films AS b
        ON b.release_year BETWEEN a.release_year::BIGINT - 1 AND a.release_year::BIGINT + 1
    WHERE (a.title, a.release_year) < (b.title, b.release_year)
        AND abs(length(one) - length(two)) <= 1
        AND (length(one) < 5 OR one[:2] = two[:2] OR one[-2:] = two[-2:])
)
SELECT title_a, year_a, title_b, year_b, (one <> two)::INTEGER AS edits
FROM candidates
WHERE list_bool_or([
    left(one, n) = left(two, n)
        AND (one[n + 2:] IN (two[n + 1:], two[n + 2:]) OR one[n + 1:] = two[n + 2:])
    FOR n IN range(length(one) + 1)
])
