WITH fetched AS (
    SELECT entry ->> 'name' AS name, {{integer: entry -> 'id'}} AS source_id,
           coalesce(nullif(entry ->> 'link', ''), entry ->> 'url') AS link,
           entry ->> 'notes' AS notes,
           {{day: entry ->> 'realtime_start'}} AS realtime_start,
           {{day: entry ->> 'realtime_end'}} AS realtime_end, response_id, position
    FROM {{entries: sources}}
    QUALIFY bool_and(name IS NOT NULL) OVER (PARTITION BY response_id))
SELECT * EXCLUDE (position) FROM fetched
QUALIFY row_number() OVER (PARTITION BY name ORDER BY response_id DESC, position DESC) = 1
