SELECT *, count(*) OVER one_subject AS record_count,
       (row_number() OVER (one_subject ORDER BY record_id) + 99) // 100 AS page_no
FROM {{subject_index}}
WINDOW one_subject AS (PARTITION BY subject_kind, subject_id)
