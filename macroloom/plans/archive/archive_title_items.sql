SELECT i.record_id AS item_id, t.record_id AS title_id, t.title AS title_name, i.title AS item_name,
       row_number() OVER (PARTITION BY t.record_id ORDER BY i.seq NULLS LAST, i.record_id)
           AS position,
       (position + 9) // 10 AS page_no, count(*) OVER (PARTITION BY t.record_id) AS item_count
FROM {{records: item}} i JOIN {{records: title}} t ON t.record_id = i.parent_id
