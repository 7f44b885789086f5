WITH candidates AS (
    SELECT *
    FROM {{requests: /category/series}}
    JOIN (SELECT DISTINCT * FROM series_categories) ON category_id = {{integer: p -> 'category_id'}}
    JOIN series_catalog USING (series_id)
    WHERE category_id >= 0)
{{series_pages}}
