SELECT tag_name, count(DISTINCT series_id) AS series_count,
       row_number() OVER (ORDER BY count(DISTINCT series_id) DESC, tag_name) AS position
FROM series_tags
WHERE tag_name IN (SELECT tag_name FROM series_tags
                   WHERE group_id = 'gen'
                     AND (tag_name ILIKE '%trade%' OR notes ILIKE '%trade%')
                     AND (tag_name ILIKE '%term%' OR notes ILIKE '%term%'))
GROUP BY tag_name
