WITH asked AS (
    SELECT request_id, skipped, page_size,
           replace(regexp_replace(lower(p ->> 'search_text'), '([!%_])', '!\1', 'g'), '*', '%')
               AS pattern
    FROM {{requests: /series/search}}
    WHERE (p ->> 'search_type') = 'series_id' AND {{text_or_absent: search_text}}
        AND {{sound_page}})
SELECT request_id, series_id, title,
       row_number() OVER (PARTITION BY request_id ORDER BY series_id) AS position
FROM asked JOIN series_catalog ON lower(series_id) LIKE pattern ESCAPE '!'
QUALIFY {{on_page: 1000}}
