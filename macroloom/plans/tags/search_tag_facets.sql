SELECT tag_name, count(*) AS series_count,
       CASE WHEN tag_name <> 'prices'
            THEN count(*) FILTER (list_contains(tags, 'prices')
                AND NOT list_contains(tags, 'retired'))
       END AS related_count
FROM series_catalog JOIN (SELECT *, unnest(tags) AS tag_name FROM {{tag_lists}}) USING (series_id)
WHERE list_has_any({{words: title}}, ['timber', 'café', 'freight'])
GROUP BY tag_name
