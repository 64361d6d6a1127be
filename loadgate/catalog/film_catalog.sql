SELECT *, count(*) OVER (PARTITION BY title, release_year) AS staged_rows
FROM stg_movies
WHERE title IS NOT NULL AND release_year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY title, release_year
    ORDER BY votes DESC NULLS LAST, rank_num, genre, description, director, actors,
        runtime_minutes, rating, revenue_millions, metascore
) = 1
