WITH RECURSIVE links AS (
    SELECT run.run_id, parent.run_id AS parent_id, coalesce(run.rows_inserted, 0) AS inserted
    FROM load_runs AS run
    LEFT JOIN load_runs AS parent
        ON parent.run_id = run.retry_of AND parent.started_at < run.started_at
), chains AS (
    SELECT run_id, run_id AS first_run_id, 0 AS retries_before, inserted
    FROM links WHERE parent_id IS NULL
    UNION ALL
    SELECT links.run_id, first_run_id, retries_before + 1, links.inserted
    FROM links JOIN chains ON chains.run_id = links.parent_id
)
SELECT run_id, first_run_id, retries_before, count(*) OVER kin AS family_runs,
    (sum(inserted) OVER kin - max(inserted) OVER kin)::BIGINT AS surplus_rows
FROM chains
WINDOW kin AS (PARTITION BY first_run_id)
