/* all authors, and the entries of every subject, theme, timeline and section, under their paths */
(WITH named AS (
     SELECT entry.author_id, entry.name_part, count(DISTINCT record_id) AS uses
     FROM archive_records, unnest(name_info) AS listed(entry)
     WHERE entry.author_id IS NOT NULL
     GROUP BY ALL),
 sections AS {{contents}}
 SELECT '/author' AS path, author_id AS entry_id,
        first(name_part ORDER BY name_part IS NULL, uses DESC, name_part) AS label,
        CAST(NULL AS BIGINT[]) AS place
 FROM named
 GROUP BY author_id
 UNION
 SELECT '/subject/' || entry.subject_id || '/records', record_id, title_info[1].title, NULL
 FROM archive_records, unnest(subject.topic) AS listed(entry)
 UNION
 SELECT '/theme/' || entry.subject_id || '/records', record_id, title_info[1].title, NULL
 FROM archive_records, unnest(subject.theme) AS listed(entry)
 UNION
 SELECT '/timeline/' || parent_id || '/events', record_id, title,
        if(day IS NULL, NULL, [day - DATE '1970-01-01'])
 FROM (SELECT *, CASE WHEN regexp_full_match(issued, '\d+') THEN issued || '-1-1'
                      WHEN regexp_full_match(issued, '\d+-\d\d') THEN issued || '-1'
                      ELSE issued END AS whole, {{day: whole}} AS day
       FROM {{records: event}})
 WHERE parent_id IN (SELECT record_id FROM {{records: timeline}})
 UNION
 SELECT '/toc/' || top.toc_id, below.toc_id, below.title, below.numbers
 FROM sections top JOIN sections below USING (owner_id)
 WHERE below.numbers[:len(top.numbers)] = top.numbers)
