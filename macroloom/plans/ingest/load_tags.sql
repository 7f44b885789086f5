WITH fetched AS (
    SELECT entry ->> 'name' AS tag_name, entry ->> 'group_id' AS group_id,
           entry ->> 'notes' AS notes,
           {{instant: entry ->> 'created'}} AS created,
           CAST({{integer: entry -> 'popularity'}} AS INTEGER) AS popularity,
           {{integer: entry -> 'series_count'}} AS series_count, response_id, position
    FROM {{entries: tags}}
    QUALIFY bool_and(
        tag_name || group_id || (entry ->> 'created') || popularity || series_count IS NOT NULL)
        OVER (PARTITION BY response_id))
SELECT * EXCLUDE (position) FROM fetched
QUALIFY row_number() OVER (PARTITION BY tag_name ORDER BY response_id DESC, position DESC) = 1
