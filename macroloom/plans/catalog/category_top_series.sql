SELECT category_id, series_id,
       CAST(row_number() OVER (PARTITION BY category_id
                               ORDER BY popularity DESC NULLS LAST, series_id) AS INTEGER)
                                   AS position,
       title, popularity
FROM (SELECT DISTINCT * FROM series_categories)
JOIN categories USING (category_id)
JOIN series_catalog USING (series_id)
QUALIFY position <= 10
