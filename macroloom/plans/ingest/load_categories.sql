WITH fetched AS (
    SELECT {{integer: entry -> 'id'}} AS category_id, entry ->> 'name' AS name,
           {{integer: entry -> 'parent_id'}} AS parent_id, response_id, position
    FROM {{entries: categories}}
    QUALIFY bool_and(category_id IS NOT NULL AND name IS NOT NULL) OVER (PARTITION BY response_id))
SELECT * EXCLUDE (position)
FROM (SELECT * FROM fetched UNION ALL SELECT category_id, name, parent_id, NULL, NULL
    FROM categories)
QUALIFY row_number() OVER (
    PARTITION BY category_id ORDER BY response_id DESC NULLS LAST, position DESC) = 1
