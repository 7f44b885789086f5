WITH listed AS (
    SELECT response_id, position, entry, true AS from_list FROM {{entries: releases}}
    UNION ALL
    SELECT response_id, 1, body -> 'release', false FROM {{responses: bulk}}),
fetched AS (
    SELECT coalesce({{integer: entry -> 'id'}}, {{integer: entry -> 'release_id'}}) AS release_id,
           entry ->> 'name' AS name, {{boolean: entry -> 'press_release'}} AS press_release,
           coalesce(nullif(entry ->> 'link', ''), entry ->> 'url') AS link,
           entry ->> 'notes' AS notes,
           {{day: entry ->> 'realtime_start'}} AS realtime_start,
           {{day: entry ->> 'realtime_end'}} AS realtime_end,
           nullif([n FOR n IN (entry ->> '$.sources[*].name') IF n IS NOT NULL], [])
               AS source_names,
           response_id, position, from_list
    FROM listed
    QUALIFY bool_and(release_id IS NOT NULL AND name IS NOT NULL) OVER (PARTITION BY response_id))
SELECT * EXCLUDE (position, from_list) FROM fetched
QUALIFY row_number() OVER (
    PARTITION BY release_id ORDER BY from_list DESC, response_id DESC, position DESC) = 1
