WITH entries AS (
    SELECT 'series' AS entity, series_id AS entity_id, title AS name, realtime_start, realtime_end
    FROM series_catalog
    UNION ALL
    SELECT 'release', CAST(release_id AS VARCHAR), name, realtime_start, realtime_end FROM releases
    UNION ALL
    SELECT 'source', CAST(source_id AS VARCHAR), name, realtime_start, realtime_end
    FROM {{source_entries}}
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY release_id, place) = 1)
SELECT *
FROM (SELECT entity, entity_id, name,
             greatest(realtime_start, DATE '2021-01-01') AS realtime_start,
             least(realtime_end, DATE '2022-12-31') AS realtime_end
      FROM entries)
WHERE realtime_start <= realtime_end
