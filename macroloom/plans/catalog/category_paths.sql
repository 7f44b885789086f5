WITH RECURSIVE tree AS (
    SELECT category_id, category_id AS root_id, 0 AS depth, [name] AS path_names
    FROM categories
    WHERE parent_id IS NULL OR parent_id = category_id
    UNION ALL
    SELECT c.category_id, root_id, depth + 1, list_append(path_names, name)
    FROM tree JOIN categories c ON c.parent_id = tree.category_id AND c.parent_id <> c.category_id)
SELECT c.category_id, root_id, depth, path_names,
       (SELECT count(*) FROM categories child
        WHERE child.parent_id = c.category_id AND child.category_id <> c.category_id) AS child_count
FROM categories c LEFT JOIN tree USING (category_id)
