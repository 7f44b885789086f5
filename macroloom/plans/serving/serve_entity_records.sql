WITH asked AS (
    SELECT request_id, endpoint[2:] AS entity, {{asked_period: requested_at}},
           p -> (entity || '_id') AS given,
           if(entity = 'series', given ->> '$', CAST({{integer: given}} AS VARCHAR)) AS entity_id
    FROM {{requests: /(series|category|release|source)}}
    WHERE {{sound_period}} AND {{text_or_absent: series_id}} AND {{count_or_absent: category_id}}
      AND {{count_or_absent: release_id}} AND {{count_or_absent: source_id}}),
records AS (
    SELECT 'release' AS entity, CAST(release_id AS VARCHAR) AS entity_id, name, realtime_start,
           realtime_end, press_release, link, notes
    FROM releases
    UNION ALL BY NAME
    (SELECT 'source' AS entity, CAST(source_id AS VARCHAR) AS entity_id, name, realtime_start,
            realtime_end, link, notes
     FROM {{source_entries}}
     QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY release_id, place) = 1)
    UNION ALL BY NAME
    SELECT 'category' AS entity, CAST(category_id AS VARCHAR) AS entity_id, name, parent_id
    FROM categories
    UNION ALL BY NAME
    SELECT 'series' AS entity, series_id AS entity_id, title AS name,
           * EXCLUDE (series_id, title) REPLACE (
               lower(frequency_short) AS frequency_short, lower(units_short) AS units_short,
               lower(seasonal_adjustment_short) AS seasonal_adjustment_short,
               {{instant: last_updated}} AS last_updated)
    FROM series_catalog),
judged AS (
    SELECT request_id, a.entity, a.entity_id,
           CASE WHEN r.entity IS NULL THEN 'not_found'
                WHEN {{valid_in_period}} THEN 'found'
                ELSE 'outside_period' END AS outcome
    FROM asked a LEFT JOIN records r ON r.entity = a.entity AND r.entity_id = a.entity_id
    WHERE a.entity_id IS NOT NULL)
SELECT *
FROM judged
LEFT JOIN (SELECT *, 'found' AS outcome FROM records) USING (entity, entity_id, outcome)
