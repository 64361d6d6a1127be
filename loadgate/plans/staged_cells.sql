-- The staged rows as the cells that would load to their values, each with its ``staged`` row.
SELECT
    COLUMNS(* EXCLUDE (metascore))::VARCHAR,
    if(isfinite(metascore) AND metascore = floor(metascore),
        printf('%.0f', least(greatest(metascore, -1), 101)), metascore::VARCHAR) AS metascore,
    stg_movies AS staged
FROM stg_movies
