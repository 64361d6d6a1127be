-- uses: datasets/strict_clean
WITH sides AS (
    SELECT NULL AS feed, COLUMNS('runtime_minutes|rating|votes|revenue_millions|metascore')::DOUBLE
    FROM stg_movies
    UNION ALL
    SELECT feed, COLUMNS('runtime_minutes|rating|votes|revenue_millions|metascore')::DOUBLE
    FROM (SELECT DISTINCT * FROM strict_clean)
), measures AS (
    SELECT * FROM (UNPIVOT sides ON COLUMNS(* EXCLUDE (feed)) INTO NAME field_name VALUE amount)
    WHERE isfinite(amount)
), baselines AS (
    SELECT field_name, list(amount ORDER BY amount) AS amounts
    FROM measures WHERE feed IS NULL GROUP BY field_name
), deciles AS (
    SELECT field_name, [amounts[(k * len(amounts) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM baselines
), binned AS (
    SELECT feed, field_name, list(len([cut FOR cut IN cuts IF cut < amount])) AS bins
    FROM measures JOIN deciles USING (field_name)
    GROUP BY feed, field_name
), shares AS (
    SELECT feed, field_name, bin, len(bins) AS total,
        (len([b FOR b IN bins IF b = bin]) + 1) / (len(bins) + 10) AS share
    FROM binned, range(10) AS numbers (bin)
)
SELECT fresh.feed, field_name, fresh.total AS new_values,
    sum((fresh.share - staged.share) * ln(fresh.share / staged.share)) AS drift_index,
    drift_index > 0.2 AS is_drifted
FROM shares AS fresh JOIN shares AS staged USING (field_name, bin)
WHERE fresh.feed IS NOT NULL AND staged.feed IS NULL
GROUP BY fresh.feed, field_name, fresh.total
