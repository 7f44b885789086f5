/* how often each word occurs in the texts and tags of each series of table records */
(SELECT word, series_id,
        CAST(count_if(field = 'title') AS INTEGER) AS title_count,
        CAST(count_if(field = 'units') AS INTEGER) AS units_count,
        CAST(count_if(field = 'notes') AS INTEGER) AS notes_count,
        CAST(count_if(field = 'tag') AS INTEGER) AS tag_count
 FROM (SELECT series_id, field, lower(unnest(regexp_extract_all(text, '[\pL\pN]+'))) AS word
       FROM (SELECT series_id, title, units, notes FROM records)
            UNPIVOT (text FOR field IN (title, units, notes))
       UNION ALL
       SELECT series_id, 'tag', unnest({{words: tag_name}})
       FROM (SELECT DISTINCT series_id, tag_name FROM series_tags)
       WHERE series_id IN (SELECT series_id FROM records))
 GROUP BY word, series_id)
