-- uses: catalog/film_catalog
WITH films AS (
    SELECT title, release_year, floor(release_year / 10) AS decade,
        COLUMNS('runtime_minutes|rating|votes|revenue_millions|metascore')::DOUBLE
    FROM film_catalog
), measures AS (
    SELECT * FROM (
        UNPIVOT films ON COLUMNS(* EXCLUDE (title, release_year, decade))
        INTO NAME field_name VALUE field_value
    )
    WHERE isfinite(field_value)
), quartiles AS (
    SELECT decade, field_name,
        list(field_value ORDER BY field_value)[(count(*) + 3) // 4] AS q1,
        list(field_value ORDER BY field_value)[(3 * count(*) + 3) // 4] AS q3
    FROM measures GROUP BY decade, field_name HAVING count(*) >= 20
)
SELECT title, release_year, field_name, field_value, q1, q3,
    if(field_value < q1, 'low', 'high') AS side
FROM measures JOIN quartiles USING (decade, field_name)
WHERE field_value NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
