SELECT request_id, directory.*
FROM {{requests: /series/group}} JOIN {{group_directory}} directory
    ON series_id = (p ->> 'series_id')
WHERE {{text_or_absent: series_id}}
