WITH maps AS (
    SELECT response_id, body ->> '$.meta.region' AS region_type,
           json_keys(body, '$.meta.data')[1] AS date_key,
           json_extract(body, '$.meta.data.*')[1] AS regions
    FROM {{responses: regional}}),
last_entries AS (
    SELECT response_id, entry ->> 'region' AS name, {{number: entry ->> 'value'}} AS value,
           entry ->> 'series_id' AS series_id
    FROM maps, unnest(json_extract(regions, '$[*]')) WITH ORDINALITY AS listed(entry, place)
    QUALIFY row_number() OVER (PARTITION BY response_id, name ORDER BY place DESC) = 1)
SELECT response_id, shape_id, region_type, name, date_key, value, series_id, geometry_json
FROM maps JOIN region_shapes USING (region_type) LEFT JOIN last_entries USING (response_id, name)
WHERE date_key IS NOT NULL
