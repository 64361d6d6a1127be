-- uses: datasets/film_timeline
WITH fields AS (
    SELECT *, 'revenue_millions' AS field_name, n_revenue_millions = '' AS is_blank,
        if(m_revenue_millions IS NULL AND isfinite(v_revenue_millions), v_revenue_millions, NULL)
            AS offered
    FROM film_timeline
    UNION ALL
    SELECT *, 'metascore', i_metascore = '', if(m_metascore IS NULL, v_metascore::DOUBLE, NULL)
    FROM film_timeline
)
SELECT record_id, field_name,
    last_value(offered IGNORE NULLS) OVER earlier AS filled_value,
    last_value(if(offered IS NULL, NULL, record_id) IGNORE NULLS) OVER earlier AS donor_id
FROM fields
WINDOW earlier AS (PARTITION BY v_title, v_release_year, field_name ORDER BY captured_at, record_id)
QUALIFY is_blank
