WITH dates AS (
    SELECT response_id, body ->> '$.meta.region' AS region_type, body ->> '$.meta.units' AS units,
           body ->> '$.meta.frequency' AS frequency,
           unnest(json_keys(body, '$.meta.data')) AS date_key,
           unnest(json_extract(body, '$.meta.data.*')) AS regions
    FROM {{responses: regional}}),
sound AS (
    SELECT *, {{day: date_key}} AS obs_date
    FROM dates
    WHERE region_type <> ''
    WINDOW response AS (PARTITION BY response_id)
    QUALIFY count(DISTINCT obs_date) OVER response = count(*) OVER response)
SELECT response_id, obs_date, CAST(place AS INTEGER) AS position, region_type, units, frequency,
       entry ->> 'region' AS region_name, entry ->> 'code' AS region_code,
       entry ->> 'series_id' AS series_id, {{number: entry ->> 'value'}} AS value
FROM sound, unnest(json_extract(regions, '$[*]')) WITH ORDINALITY AS listed(entry, place)
