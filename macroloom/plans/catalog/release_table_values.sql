WITH RECURSIVE elements AS (SELECT DISTINCT * FROM release_elements),
tree AS (
    SELECT element_id, release_id, [element_id] AS path_ids, name, series_id
    FROM elements e
    WHERE NOT EXISTS (SELECT 1 FROM elements p
                      WHERE p.element_id = e.parent_id AND p.release_id = e.release_id)
    UNION ALL
    SELECT e.element_id, e.release_id, list_append(path_ids, e.element_id), e.name, e.series_id
    FROM tree JOIN elements e ON e.parent_id = tree.element_id AND e.release_id = tree.release_id),
sizes AS (
    SELECT element_id, count(*) - 1 AS descendant_count
    FROM (SELECT unnest(path_ids) AS element_id FROM tree)
    GROUP BY element_id)
SELECT element_id, release_id, path_ids[1] AS top_id, path_ids, descendant_count, name, series_id,
       value
FROM tree
JOIN sizes USING (element_id)
LEFT JOIN (SELECT * FROM {{current_rows}} WHERE obs_date = DATE '2024-01-01') USING (series_id)
