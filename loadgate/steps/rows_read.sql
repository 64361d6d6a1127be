SELECT count(*) AS rows_read FROM raw_movies
