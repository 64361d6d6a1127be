-- The cells of each reject that has a fix, after its last fixes.
-- uses: rejects/unpack_reject_payloads
WITH last_fixes AS (
    SELECT * FROM reject_fixes
    WHERE header_name IN ('Rank', 'Title', 'Genre', 'Description', 'Director', 'Actors', 'Year',
        'Runtime (Minutes)', 'Rating', 'Votes', 'Revenue (Millions)', 'Metascore')
    QUALIFY row_number() OVER (
        PARTITION BY reject_id, header_name ORDER BY fixed_at DESC, fix_id DESC) = 1
), fixes AS (
    SELECT reject_id, map(list(header_name), list(coalesce(new_value, ''))) AS fixed
    FROM last_fixes GROUP BY reject_id
)
SELECT
    coalesce(fixed['Rank'], rank_num) AS rank_num,
    coalesce(fixed['Title'], title) AS title,
    coalesce(fixed['Genre'], genre) AS genre,
    coalesce(fixed['Description'], description) AS description,
    coalesce(fixed['Director'], director) AS director,
    coalesce(fixed['Actors'], actors) AS actors,
    coalesce(fixed['Year'], release_year) AS release_year,
    coalesce(fixed['Runtime (Minutes)'], runtime_minutes) AS runtime_minutes,
    coalesce(fixed['Rating'], rating) AS rating,
    coalesce(fixed['Votes'], votes) AS votes,
    coalesce(fixed['Revenue (Millions)'], revenue_millions) AS revenue_millions,
    coalesce(fixed['Metascore'], metascore) AS metascore,
    reject_id
FROM unpack_reject_payloads JOIN fixes USING (reject_id)
