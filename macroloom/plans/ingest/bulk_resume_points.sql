WITH RECURSIVE good AS (
    SELECT run_id, response_id, page_cursor, {{boolean: body -> 'has_more'}} AS has_more,
           body ->> 'next_cursor' AS next_cursor
    FROM {{responses: bulk}}
    WHERE json_array_length(body -> 'series') > 0
      AND (NOT has_more OR has_more AND next_cursor IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY run_id, page_cursor ORDER BY response_id DESC) = 1),
walk AS (
    SELECT run_id, [response_id] AS visited, has_more, next_cursor FROM good
        WHERE page_cursor IS NULL
    UNION ALL
    SELECT g.run_id, list_append(visited, response_id), g.has_more, g.next_cursor
    FROM walk w JOIN good g ON g.run_id = w.run_id AND g.page_cursor = w.next_cursor
    WHERE w.has_more AND NOT list_contains(visited, response_id)),
ends AS (
    SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY run_id
           ORDER BY len(visited) DESC) = 1)
SELECT run_id, coalesce(len(visited), 0) AS page_count, has_more IS FALSE AS is_complete,
       CASE WHEN has_more THEN next_cursor END AS resume_cursor,
       coalesce(good_pages, 0) - page_count AS stray_pages
FROM (SELECT DISTINCT run_id FROM api_responses WHERE kind = 'bulk' AND run_id IS NOT NULL)
LEFT JOIN ends USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS good_pages FROM good GROUP BY ALL) USING (run_id)
