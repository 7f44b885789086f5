WITH paged AS (
    SELECT release_id, series_id, obs_date, value,
           (row_number() OVER (PARTITION BY release_id ORDER BY series_id, obs_date) + 999) // 1000
               AS page_no
    FROM {{current_rows}} JOIN series_catalog USING (series_id)
    WHERE release_id IS NOT NULL),
summed AS (
    SELECT release_id, page_no, count(*) AS row_count, count(DISTINCT series_id) AS series_count,
           count(*) - count(value) AS missing_count,
           first(series_id || ',' || obs_date ORDER BY series_id, obs_date) AS first_cursor
    FROM paged
    GROUP BY release_id, page_no)
SELECT *, lead(first_cursor) OVER (PARTITION BY release_id ORDER BY page_no) AS next_cursor,
       next_cursor IS NOT NULL AS has_more
FROM summed
