WITH RECURSIVE elements AS (
    SELECT *, row_number() OVER (
                  ORDER BY parent_id NULLS FIRST, {{number: line}} NULLS LAST, element_id) AS place
    FROM (SELECT DISTINCT * FROM release_elements)),
walked AS (
    SELECT release_id, element_id, element_id AS top_id, [place] AS places
    FROM elements e
    WHERE NOT EXISTS (FROM elements p
                      WHERE p.release_id = e.release_id AND p.element_id = e.parent_id)
    UNION ALL
    SELECT e.release_id, e.element_id, top_id, list_append(places, place)
    FROM walked w JOIN elements e ON e.release_id = w.release_id AND e.parent_id = w.element_id),
sizes AS (
    SELECT place, count(*) AS size FROM (SELECT unnest(places) AS place FROM walked) GROUP BY place)
SELECT release_id, element_id, top_id,
       row_number() OVER (PARTITION BY top_id ORDER BY places) AS position,
       position + size - 1 AS last_position, CAST(len(places) AS INTEGER) AS depth, name, series_id
FROM walked JOIN elements USING (release_id, element_id) JOIN sizes USING (place)
