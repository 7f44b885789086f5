/* the name entries of archive records that have an author and a known role */
(SELECT DISTINCT entry.author_id, entry.role AS name_role, entry.name_part, record_id,
        title_info[1].title AS title
 FROM archive_records, unnest(name_info) AS listed(entry)
 WHERE entry.author_id IS NOT NULL
   AND entry.role IN ('creator', 'contributor', 'editor', 'repository', 'uncertain', 'subject'))
