SELECT record_id,
    trim(nullif(COLUMNS('^(title|genre|description|director|actors)$'), ''), ' ') AS "\1"
FROM raw_movies
