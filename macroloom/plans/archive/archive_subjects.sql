SELECT subject_kind, subject_id, subject_label, count(*) AS record_count
FROM {{subject_index}}
GROUP BY ALL
