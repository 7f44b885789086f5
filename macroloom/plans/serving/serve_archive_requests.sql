WITH entries(endpoint, role, entry_id, name, place) AS (
    SELECT '/title/' || parent_id || '/items', NULL, record_id, title, if(seq IS NULL, NULL, [seq])
    FROM {{records: item}}
    WHERE parent_id IN (SELECT record_id FROM {{records: title}})
    UNION
    SELECT '/' || record_type || '/' || owner_id || '/toc', NULL, toc_id, title, numbers
    FROM {{contents}} JOIN archive_records ON record_id = owner_id
    UNION
    SELECT '/author/' || author_id || '/records', name_role, record_id, title, NULL FROM {{credits}}
    UNION
    SELECT if(subject_kind = 'topic', '/subject', '/theme'), NULL, subject_id, subject_label, NULL
    FROM {{subject_index}}
    WHERE subject_kind <> 'geographic'
    UNION
    SELECT '/timeline', NULL, record_id, title, NULL FROM {{records: timeline}}
    UNION
    SELECT path, NULL, entry_id, label, place FROM {{archive_listings}}),
listed AS (
    SELECT DISTINCT request_id, entry_id, name, place, page_size,
           (greatest({{integer: p -> 'page'}}, 1) - 1) * coalesce(page_size, 10) AS skipped
    FROM {{requests: .*}} JOIN entries USING (endpoint)
    WHERE request_id IN (SELECT request_id FROM request_log WHERE service = 'archive')
      AND {{count_or_absent: limit}} AND {{count_or_absent: page}}
      AND coalesce(p ->> 'role', 'creator') IN (
          'creator', 'contributor', 'editor', 'repository', 'uncertain', 'subject')
      AND coalesce(role = (p ->> 'role'), true))
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY place NULLS LAST, entry_id) AS position,
       entry_id, name, count(*) OVER (PARTITION BY request_id) AS entry_count
FROM listed
QUALIFY {{on_page: 10}}
