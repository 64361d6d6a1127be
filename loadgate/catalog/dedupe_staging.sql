SELECT *, count(*) AS copies FROM stg_movies GROUP BY ALL
