-- Every cell of every delivered row, as the strict profile reads it.
-- uses: datasets/white_space
SELECT
    record_id, feed, field_name, cell,
    trim(coalesce(cell, ''), chars) AS stripped,
    stripped = '' AS is_blank,
    CASE WHEN regexp_full_match(stripped, '[+-]?\d(_?\d){0,37}')
        THEN replace(stripped, '_', '')::DECIMAL(38, 0) END AS as_integer,
    CASE WHEN regexp_full_match(stripped,
        '(?i)[+-]?(nan|inf|infinity|(\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)(e[+-]?\d(_?\d)*)?)')
        THEN replace(stripped, '_', '')::DOUBLE END AS as_number
FROM raw_movies UNPIVOT INCLUDE NULLS (cell FOR field_name IN (
    rank_num, title, genre, description, director, actors, release_year, runtime_minutes,
    rating, votes, revenue_millions, metascore
)), white_space
