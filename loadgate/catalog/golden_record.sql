-- uses: datasets/strict_clean
WITH says AS (
    SELECT title, release_year, nullif(genre, '') AS genre, nullif(director, '') AS director,
        runtime_minutes, metascore
    FROM strict_clean
    QUALIFY row_number() OVER (
        PARTITION BY feed, title, release_year ORDER BY captured_at DESC NULLS LAST, record_id DESC
    ) = 1
), counted AS (
    SELECT *,
        count(genre) OVER (PARTITION BY title, release_year, genre) AS for_genre,
        count(director) OVER (PARTITION BY title, release_year, director) AS for_director,
        count(*) OVER (PARTITION BY title, release_year, runtime_minutes) AS for_runtime,
        count(*) OVER (PARTITION BY title, release_year, metascore) AS for_metascore
    FROM says
)
SELECT
    title, release_year, count(*) AS feed_count,
    first(genre ORDER BY for_genre DESC, genre) AS genre,
    first(director ORDER BY for_director DESC, director) AS director,
    first(runtime_minutes ORDER BY for_runtime DESC, runtime_minutes) AS runtime_minutes,
    first(metascore ORDER BY for_metascore DESC, metascore) AS metascore,
    concat_ws('|',
        if(count(DISTINCT genre) > 1, 'genre', NULL),
        if(count(DISTINCT director) > 1, 'director', NULL),
        if(count(DISTINCT runtime_minutes) > 1, 'runtime_minutes', NULL),
        if(count(DISTINCT metascore) > 1, 'metascore', NULL)) AS conflicts
FROM counted
GROUP BY title, release_year
