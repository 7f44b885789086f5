WITH links AS (
    SELECT parent_id AS category_id, 'child' AS relation, category_id AS linked_id FROM categories
    UNION
    SELECT category_id, 'related', unnest(related_ids) FROM categories)
SELECT l.*, linked.name AS linked_name,
       (SELECT count(DISTINCT series_id) FROM series_categories m WHERE m.category_id = linked_id)
           AS linked_series
FROM links l JOIN categories linked ON linked.category_id = linked_id
WHERE l.category_id <> linked_id AND l.category_id IN (SELECT category_id FROM categories)
