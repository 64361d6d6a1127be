-- Every delivered row with its strict values (v_), messages (m_) and reason.
-- uses: datasets/white_space
WITH stripped AS (
    SELECT raw_movies.*,
        trim(coalesce(COLUMNS('^(title|genre|description|director|actors)$'), ''), chars) AS "v_\1",
        trim(coalesce(COLUMNS('^(rank_num|release_year|runtime_minutes|votes|metascore)$'), ''),
            chars) AS "i_\1",
        trim(coalesce(COLUMNS('^(rating|revenue_millions)$'), ''), chars) AS "n_\1"
    FROM raw_movies, white_space
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(COLUMNS('^i_(.*)'), '[+-]?\d(_?\d){0,37}')
            THEN replace(COLUMNS('^i_(.*)'), '_', '')::HUGEINT END AS "v_\1",
        CASE WHEN regexp_full_match(COLUMNS('^n_(.*)'),
            '(?i)[+-]?(nan|inf|infinity|'
            || '(\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)(e[+-]?\d(_?\d)*)?)')
            THEN replace(COLUMNS('^n_(.*)'), '_', '')::DOUBLE END AS "v_\1"
    FROM stripped
)
SELECT *,
    CASE WHEN v_title = '' THEN 'Missing Title' END AS m_title,
    CASE WHEN v_rank_num IS NULL OR v_rank_num > 2147483647 THEN 'Rank is not an integer'
        WHEN v_rank_num < 1 THEN 'Rank must be positive' END AS m_rank_num,
    CASE WHEN v_release_year IS NULL THEN 'Year is not an integer'
        WHEN v_release_year NOT BETWEEN 1900 AND 2030 THEN 'Year out of allowed range'
    END AS m_release_year,
    CASE WHEN i_runtime_minutes = '' THEN 'Missing Runtime'
        WHEN v_runtime_minutes IS NULL THEN 'Runtime is not an integer'
        WHEN v_runtime_minutes NOT BETWEEN 1 AND 400 THEN 'Runtime out of range 1–400 minutes'
    END AS m_runtime_minutes,
    CASE WHEN n_rating = '' THEN 'Missing Rating'
        WHEN v_rating IS NULL THEN 'Rating is not a number'
        WHEN v_rating NOT BETWEEN 0 AND 10 AND NOT isnan(v_rating) THEN 'Rating out of range 0–10'
    END AS m_rating,
    CASE WHEN i_votes = '' THEN 'Missing Votes'
        WHEN v_votes IS NULL OR v_votes > 2147483647 THEN 'Votes is not an integer'
        WHEN v_votes < 0 THEN 'Votes must be non-negative' END AS m_votes,
    CASE WHEN n_revenue_millions = '' THEN 'Missing Revenue'
        WHEN v_revenue_millions IS NULL THEN 'Revenue is not a number'
        WHEN v_revenue_millions < 0 THEN 'Revenue must be non-negative' END AS m_revenue_millions,
    CASE WHEN i_metascore = '' THEN 'Missing Metascore'
        WHEN v_metascore IS NULL THEN 'Metascore is not an integer'
        WHEN v_metascore NOT BETWEEN 0 AND 100 THEN 'Metascore out of range 0–100'
    END AS m_metascore,
    concat_ws('; ', m_title, m_rank_num, m_release_year, m_runtime_minutes, m_rating, m_votes,
        m_revenue_millions, m_metascore) AS error_reason,
    json_object(
        'Rank', coalesce(rank_num, ''),
        'Title', coalesce(title, ''),
        'Genre', coalesce(genre, ''),
        'Description', coalesce(description, ''),
        'Director', coalesce(director, ''),
        'Actors', coalesce(actors, ''),
        'Year', coalesce(release_year, ''),
        'Runtime (Minutes)', coalesce(runtime_minutes, ''),
        'Rating', coalesce(rating, ''),
        'Votes', coalesce(votes, ''),
        'Revenue (Millions)', coalesce(revenue_millions, ''),
        'Metascore', coalesce(metascore, '')
    )::VARCHAR AS raw_record
FROM parsed
