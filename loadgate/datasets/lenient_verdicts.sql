-- Every delivered row with its lenient values (v_), messages (m_) and reason.
WITH trimmed AS (
    SELECT *,
        regexp_replace(COLUMNS('^(rank_num|release_year|runtime_minutes|votes|metascore)$'),
            '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS "i_\1",
        regexp_replace(COLUMNS('^(rating|revenue_millions)$'),
            '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS "n_\1",
        coalesce(trim(COLUMNS('^(title|runtime_minutes|rating|votes|revenue_millions|metascore)$'),
            ' '), '') = '' AS "no_\1"
    FROM raw_movies
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(COLUMNS('^i_(.*)'), '[+-]?(\d+|\d*\.\d*)')
            THEN TRY_CAST(regexp_replace(COLUMNS('^i_(.*)'), '^([+-]?)(\d*).*', '\10\2') AS INTEGER)
        END AS "v_\1",
        CASE WHEN regexp_full_match(COLUMNS('^n_(.*)'),
            '(?i)nan|[+-]?(inf|infinity|(\d+\.?\d*|\.\d+)(e[+-]?\d+)?[fd]?)')
            THEN regexp_replace(COLUMNS('^n_(.*)'), '([\d.])[fFdD]$', '\1')::FLOAT END AS "v_\1"
    FROM trimmed
)
SELECT *,
    CASE WHEN no_title THEN 'Missing Title' END AS m_title,
    CASE WHEN (v_rank_num > 0) IS NOT TRUE THEN 'Rank invalid (must be positive integer)'
    END AS m_rank_num,
    CASE WHEN (v_release_year BETWEEN 1900 AND 2030) IS NOT TRUE
        THEN 'Year out of allowed range (1900-2030)' END AS m_release_year,
    CASE WHEN no_runtime_minutes THEN 'Missing Runtime'
        WHEN (v_runtime_minutes BETWEEN 1 AND 400) IS NOT TRUE
        THEN 'Runtime out of range 1–400 minutes' END AS m_runtime_minutes,
    CASE WHEN no_rating THEN 'Missing Rating'
        WHEN (v_rating BETWEEN 0 AND 10) IS NOT TRUE THEN 'Rating out of range 0–10'
    END AS m_rating,
    CASE WHEN no_votes THEN 'Missing Votes'
        WHEN (v_votes >= 0) IS NOT TRUE THEN 'Votes must be non-negative' END AS m_votes,
    CASE WHEN no_revenue_millions THEN 'Missing Revenue'
        WHEN (v_revenue_millions >= 0) IS NOT TRUE THEN 'Revenue must be non-negative'
    END AS m_revenue_millions,
    CASE WHEN no_metascore THEN 'Missing Metascore'
        WHEN (v_metascore BETWEEN 0 AND 100) IS NOT TRUE THEN 'Metascore out of range 0–100'
    END AS m_metascore,
    concat_ws('; ', m_title, m_rank_num, m_release_year, m_runtime_minutes, m_rating, m_votes,
        m_revenue_millions, m_metascore) AS error_reason,
    json_merge_patch('{}', json_object(
        'Rank', nullif(rank_num, ''),
        'Title', nullif(title, ''),
        'Genre', nullif(genre, ''),
        'Description', nullif(description, ''),
        'Director', nullif(director, ''),
        'Actors', nullif(actors, ''),
        'Year', nullif(release_year, ''),
        'Runtime (Minutes)', nullif(runtime_minutes, ''),
        'Rating', nullif(rating, ''),
        'Votes', nullif(votes, ''),
        'Revenue (Millions)', nullif(revenue_millions, ''),
        'Metascore', nullif(metascore, '')
    ))::VARCHAR AS raw_record
FROM parsed
