-- uses: datasets/strict_verdicts
WITH ranks AS (
    SELECT source_file, v_rank_num::INTEGER AS place, count(DISTINCT record_id) AS records,
        lag(v_rank_num::INTEGER, 1, 0) OVER (PARTITION BY source_file ORDER BY v_rank_num) AS below
    FROM strict_verdicts
    WHERE m_rank_num IS NULL
    GROUP BY source_file, v_rank_num
)
SELECT source_file, place AS first_rank, place AS last_rank, 'tie' AS fault, records
FROM ranks WHERE records > 1
UNION ALL
SELECT source_file, below + 1, place - 1, 'gap', 0 FROM ranks WHERE place - below > 1
