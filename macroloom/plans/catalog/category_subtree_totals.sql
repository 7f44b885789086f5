WITH RECURSIVE subtree AS (
    SELECT category_id AS top_id, category_id FROM categories
    UNION
    SELECT top_id, c.category_id FROM subtree JOIN categories c
           ON c.parent_id = subtree.category_id)
SELECT top_id AS category_id, count(DISTINCT t.category_id) AS category_count,
       count(DISTINCT m.series_id) FILTER (t.category_id = top_id) AS direct_series,
       count(DISTINCT m.series_id) AS subtree_series,
       first(s.series_id ORDER BY popularity DESC NULLS LAST, s.series_id NULLS LAST)
           AS top_series_id
FROM subtree t
LEFT JOIN series_categories m ON m.category_id = t.category_id
LEFT JOIN series_catalog s ON s.series_id = m.series_id
GROUP BY top_id
