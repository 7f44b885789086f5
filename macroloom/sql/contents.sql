/* the contents entries under every title and item, with their outline numbers */
(WITH RECURSIVE numbered AS (
     SELECT *, row_number() OVER (PARTITION BY parent_id ORDER BY seq NULLS LAST, record_id)
            AS number
     FROM {{records: toc}}),
 tree AS (
     SELECT record_id AS toc_id, parent_id AS owner_id, [number] AS numbers, title
     FROM numbered
     WHERE parent_id IN (SELECT record_id FROM archive_records
         WHERE record_type IN ('title', 'item'))
     UNION ALL
     SELECT record_id, owner_id, list_append(numbers, number), numbered.title
     FROM tree JOIN numbered ON parent_id = toc_id)
 SELECT *, array_to_string(numbers, '.') AS outline FROM tree)
