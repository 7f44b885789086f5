SELECT request_id, c.category_id,
       if(endpoint = '/category/children', 'child', 'related') AS relation,
       linked.category_id AS linked_id, linked.name AS linked_name
FROM {{requests: /category/(children|related)}}
JOIN categories c ON c.category_id = {{integer: p -> 'category_id'}}
JOIN categories linked ON linked.category_id <> c.category_id
WHERE c.category_id >= 0
  AND if(relation = 'child', linked.parent_id = c.category_id,
         list_contains(c.related_ids, linked.category_id))
