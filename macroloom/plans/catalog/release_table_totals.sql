WITH RECURSIVE elements AS (SELECT DISTINCT * FROM release_elements),
subtree AS (
    SELECT release_id, element_id AS top_id, element_id, series_id FROM elements
    UNION
    SELECT e.release_id, top_id, e.element_id, e.series_id
    FROM subtree s JOIN elements e ON e.release_id = s.release_id AND e.parent_id = s.element_id)
SELECT t.release_id, top_id AS element_id, count(*) AS line_count,
       count(DISTINCT t.series_id) AS series_count,
       first(s.series_id ORDER BY popularity DESC NULLS LAST, s.series_id NULLS LAST)
           AS top_series_id,
       max(observation_start) AS common_start, min(observation_end) AS common_end,
       max({{instant: s.last_updated}}) AS last_updated
FROM subtree t LEFT JOIN series_catalog s ON s.series_id = t.series_id
GROUP BY t.release_id, top_id
