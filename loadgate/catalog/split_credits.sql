-- uses: datasets/white_space
-- uses: catalog/film_catalog
WITH lists AS (
    SELECT title, release_year, unnest(['genre', 'director', 'actor']) AS credit_kind,
        unnest([split(genre, ','), [director], split(actors, ',')]) AS parts
    FROM film_catalog
), written AS (
    SELECT title, release_year, credit_kind, trim(unnest(parts), chars) AS credit_name,
        generate_subscripts(parts, 1) AS position
    FROM lists, white_space
)
SELECT title, release_year, credit_kind, credit_name, (row_number() OVER (
    PARTITION BY title, release_year, credit_kind ORDER BY min(position)))::INTEGER AS place
FROM written
WHERE credit_name <> ''
GROUP BY title, release_year, credit_kind, credit_name
