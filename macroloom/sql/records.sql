/* the archive records of a type, each once */
(SELECT DISTINCT record_id, parent_id, seq, title_info[1].title AS title,
        origin_info.date_issued[1] AS issued
 FROM archive_records
 WHERE record_type = '$1')
