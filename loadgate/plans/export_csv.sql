SELECT * REPLACE (
    nullif(title, '') AS title, nullif(genre, '') AS genre, nullif(description, '') AS description,
    nullif(director, '') AS director, nullif(actors, '') AS actors
)
FROM stg_movies
