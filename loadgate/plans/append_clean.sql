-- uses: steps/clean_strict
SELECT * FROM stg_movies UNION ALL SELECT * FROM clean_strict
