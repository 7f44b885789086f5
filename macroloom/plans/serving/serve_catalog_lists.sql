WITH asked AS (
    SELECT *, {{asked_period: requested_at}}, coalesce(p ->> 'order_by', 'release_id') AS order_by,
           CASE split_part(endpoint, '/', 2)
               WHEN 'source' THEN p ->> 'source_id'
               WHEN 'release' THEN p ->> 'release_id'
               WHEN 'series' THEN p ->> 'series_id'
               ELSE ''
           END AS owner
    FROM {{calls: .*}}
    WHERE source_table = 'listing_log' AND {{sound_sorted_page}} AND {{sound_period}}
      AND {{count_or_absent: source_id}} AND {{count_or_absent: release_id}}
      AND {{text_or_absent: series_id}}
      AND order_by IN (
          'name', 'press_release', 'realtime_start', 'realtime_end', 'release_id', 'source_id')),
links AS {{source_entries}},
members(endpoint, owner, entity, entity_id) AS (
    SELECT '/releases', '', 'release', release_id FROM releases
    UNION SELECT '/sources', '', 'source', source_id FROM links
    UNION SELECT '/source/releases', CAST(source_id AS VARCHAR), 'release', release_id FROM links
    UNION SELECT '/release/sources', CAST(release_id AS VARCHAR), 'source', source_id FROM links
    UNION SELECT '/series/release', series_id, 'release', release_id FROM series_catalog
    UNION SELECT '/series/categories', series_id, 'category', category_id FROM series_categories),
entries AS (
    SELECT 'release' AS entity, release_id AS entity_id, name, realtime_start, realtime_end,
           press_release, link, notes
    FROM releases
    UNION ALL BY NAME
    (SELECT 'source' AS entity, source_id AS entity_id, name, realtime_start, realtime_end, link,
            notes
     FROM links
     QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY release_id, place) = 1)
    UNION ALL BY NAME
    SELECT 'category' AS entity, category_id AS entity_id, name, parent_id FROM categories),
found AS (
    SELECT *, CASE order_by
                  WHEN 'name' THEN name
                  WHEN 'press_release' THEN CAST(press_release AS VARCHAR)
                  WHEN 'realtime_start' THEN CAST(realtime_start AS VARCHAR)
                  WHEN 'realtime_end' THEN CAST(realtime_end AS VARCHAR)
                  ELSE CAST(entity_id + 50000000000000000000 AS VARCHAR)
              END AS sort_value
    FROM asked JOIN members USING (endpoint, owner) JOIN entries USING (entity, entity_id)
    WHERE {{valid_in_period}})
SELECT request_id, entity_id, entity,
       row_number() OVER (
           PARTITION BY request_id
           ORDER BY if(descending, NULL, sort_value) NULLS LAST,
                    if(descending, sort_value, NULL) DESC NULLS LAST, entity_id) AS position,
       name, realtime_start, realtime_end, press_release, link, notes, parent_id
FROM found
QUALIFY {{on_page: 1000}}
