/* every subject's records, with its most used label */
(WITH entries AS (
     SELECT DISTINCT subject_kind, entry.subject_id, entry.label, record_id
     FROM (SELECT 'topic' AS subject_kind, record_id, unnest(subject.topic) AS entry
         FROM archive_records
           UNION ALL SELECT 'theme', record_id, unnest(subject.theme) FROM archive_records
           UNION ALL SELECT 'geographic', record_id, unnest(subject.geographic)
               FROM archive_records)
     WHERE entry.subject_id IS NOT NULL),
 labels AS (
     SELECT subject_kind, subject_id, label AS subject_label
     FROM entries
     WHERE label IS NOT NULL
     GROUP BY subject_kind, subject_id, label
     QUALIFY row_number() OVER (PARTITION BY subject_kind, subject_id
         ORDER BY count(*) DESC, label) = 1)
 SELECT DISTINCT subject_kind, subject_id, record_id, subject_label
 FROM entries LEFT JOIN labels USING (subject_kind, subject_id))
