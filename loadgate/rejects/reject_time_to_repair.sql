-- uses: datasets/film_timeline
WITH records AS (
    SELECT *, if(error_reason = '', record_id, NULL) AS good_id,
        if(error_reason = '', epoch_us(captured_at), NULL) AS good_at
    FROM film_timeline
)
SELECT record_id, v_title AS title, v_release_year::INTEGER AS release_year,
    last_value(good_id IGNORE NULLS) OVER later AS repaired_by,
    (last_value(good_at IGNORE NULLS) OVER later - epoch_us(captured_at)) // 1000000 AS wait_seconds
FROM records
WINDOW later AS (PARTITION BY v_title, v_release_year ORDER BY captured_at DESC, record_id DESC)
QUALIFY error_reason <> ''
