WITH payloads AS (
    SELECT reject_id, TRY_CAST(raw_record AS JSON) AS parsed,
        CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS payload
    FROM stg_rejects
)
SELECT
    reject_id,
    payload IS NOT NULL AS is_readable,
    payload ->> 'Rank' AS rank_num,
    payload ->> 'Title' AS title,
    payload ->> 'Genre' AS genre,
    payload ->> 'Description' AS description,
    payload ->> 'Director' AS director,
    payload ->> 'Actors' AS actors,
    payload ->> 'Year' AS release_year,
    payload ->> 'Runtime (Minutes)' AS runtime_minutes,
    payload ->> 'Rating' AS rating,
    payload ->> 'Votes' AS votes,
    payload ->> 'Revenue (Millions)' AS revenue_millions,
    payload ->> 'Metascore' AS metascore,
    CASE WHEN is_readable THEN coalesce(array_to_string(list_sort([
        name FOR name IN json_keys(payload)
        IF name NOT IN ('Rank', 'Title', 'Genre', 'Description', 'Director', 'Actors', 'Year',
            'Runtime (Minutes)', 'Rating', 'Votes', 'Revenue (Millions)', 'Metascore')
    ]), '|'), '') END AS extra_keys
FROM payloads
