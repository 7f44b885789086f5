SELECT category_id, tag_name, count(*) AS series_count,
       CASE WHEN tag_name <> 'monthly'
            THEN count(*) FILTER (list_contains(tags, 'monthly')
                AND NOT list_contains(tags, 'retired'))
       END AS related_count,
       row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, tag_name) AS position
FROM (SELECT DISTINCT * FROM series_categories)
JOIN categories USING (category_id)
JOIN (SELECT *, unnest(tags) AS tag_name FROM {{tag_lists}}) USING (series_id)
GROUP BY category_id, tag_name
