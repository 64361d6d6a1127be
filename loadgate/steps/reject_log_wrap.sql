WITH log AS (
    SELECT coalesce(COLUMNS(*), '') AS "\0"
    FROM (SELECT * RENAME (rank_num AS rank, release_year AS year) FROM reject_log)
)
SELECT source_file, to_json(log)::VARCHAR AS raw_record, error_reason FROM log
