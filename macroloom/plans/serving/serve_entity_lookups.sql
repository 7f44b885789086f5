WITH asked AS (
    SELECT DISTINCT request_id, endpoint[2:] AS entity,
           json_extract({{json_object: params}}, endpoint || '_id') AS given,
           CASE WHEN json_type(given) = if(entity = 'series', 'VARCHAR', 'UBIGINT')
                THEN given ->> '$' END AS entity_id
    FROM request_log
    WHERE endpoint IN ('/series', '/category', '/release', '/source')),
known(entity, entity_id, name) AS (
    SELECT 'series', series_id, title FROM series_catalog
    UNION ALL SELECT 'category', CAST(category_id AS VARCHAR), name FROM categories
    UNION ALL SELECT 'release', CAST(release_id AS VARCHAR), name FROM releases
    UNION ALL SELECT 'source', CAST(source_id AS VARCHAR), min(name)
              FROM {{source_entries}} GROUP BY source_id)
SELECT request_id, a.entity, a.entity_id,
       CASE WHEN a.entity_id IS NULL THEN 'refused'
            WHEN k.entity_id IS NULL THEN 'not_found'
            ELSE 'found' END AS outcome,
       name
FROM asked a LEFT JOIN known k ON k.entity = a.entity AND k.entity_id = a.entity_id
