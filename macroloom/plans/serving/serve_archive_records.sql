WITH asked AS (
    SELECT DISTINCT source_table, request_id, split_part(endpoint, '/', 2) AS entity,
           TRY_CAST(split_part(endpoint, '/', 3) AS BIGINT) AS entity_id
    FROM (SELECT *, 'request_log' AS source_table FROM request_log
          UNION ALL
          SELECT *, 'listing_log' FROM listing_log)
    WHERE regexp_full_match(endpoint,
                            '(?s)/(title|item|timeline|author|subject|theme)/[0-9]+(/.*)?')
      AND entity_id IS NOT NULL),
mentions AS (
    SELECT 'author' AS entity, e.author_id AS entity_id, e.name_part AS label, record_id
    FROM archive_records, unnest(name_info) AS listed(e)
    UNION
    SELECT 'subject', e.subject_id, e.label, record_id
    FROM archive_records, unnest(subject.topic) AS listed(e)
    UNION
    SELECT 'theme', e.subject_id, e.label, record_id
    FROM archive_records, unnest(subject.theme) AS listed(e)),
counted AS (
    SELECT entity, entity_id, count(DISTINCT record_id) AS record_count,
           first(label ORDER BY uses DESC, label) AS label
    FROM (SELECT *, count(label) OVER (PARTITION BY entity, entity_id, label) AS uses FROM mentions)
    GROUP BY entity, entity_id)
SELECT asked.*, coalesce(record_id, record_count) IS NOT NULL AS found,
       coalesce(label, title_info[1].title) AS label, record_count, parent_id,
       [e.name_part FOR e IN name_info] AS author_names, origin_info.date_issued AS dates_issued,
       languages, genres, abstracts, access_condition, url
FROM asked
LEFT JOIN counted USING (entity, entity_id)
LEFT JOIN (SELECT DISTINCT * FROM archive_records) ON record_type = entity AND record_id = entity_id
