WITH events AS (
    SELECT *, issued || CASE WHEN regexp_full_match(issued, '\d{4}') THEN '-01-01'
                             WHEN regexp_full_match(issued, '\d{4}-\d\d') THEN '-01'
                             ELSE '' END AS completed,
           {{day: completed}} AS event_date
    FROM {{records: event}}
    WHERE parent_id IN (SELECT record_id FROM {{records: timeline}}))
SELECT record_id AS event_id, parent_id AS timeline_id, event_date,
       row_number() OVER (PARTITION BY parent_id ORDER BY event_date NULLS LAST, record_id)
           AS position,
       (position + 9) // 10 AS page_no, title
FROM events
