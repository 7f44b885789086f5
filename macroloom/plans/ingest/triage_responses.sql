WITH located AS (
    SELECT *, CASE kind
                  WHEN 'bulk' THEN body -> 'series'
                  WHEN 'series' THEN coalesce({{present: body -> 'seriess'}}, body -> 'series')
                  WHEN 'shapes' THEN body -> 'features'
                  WHEN 'regional' THEN body -> '$.meta.data'
                  ELSE json_extract(body, '/' || kind)
              END AS container
    FROM (SELECT *, {{json_object: payload}} AS body FROM (SELECT DISTINCT * FROM api_responses))),
counted AS (
    SELECT *, CASE WHEN json_type(container) = 'ARRAY' THEN json_array_length(container)
                   WHEN json_type(container) <> 'OBJECT' THEN NULL
                   WHEN kind = 'series_group' THEN sign(len(json_keys(container)))
                   ELSE len(json_keys(container)) END AS entries
    FROM located)
SELECT response_id, kind,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN body IS NULL THEN 'malformed'
            WHEN entries IS NULL THEN 'missing'
            WHEN entries = 0 THEN 'empty'
            WHEN kind = 'regional' AND coalesce(body ->> '$.meta.region', '') = '' THEN 'no_region'
            ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'ok' THEN CAST(entries AS INTEGER) END AS entry_count
FROM counted
