WITH asked AS {{requests: /v2/release/observations}},
paged AS (
    SELECT *, 1 + (position - 1) // coalesce(page_size, 100000) AS page_no
    FROM {{bulk_rows: request_id}}),
summed AS (
    SELECT request_id, release_id, page_no, count(*) AS row_count,
           count(DISTINCT series_id) AS series_count, count(*) - count(value) AS missing_count,
           first(series_id || ',' || obs_date ORDER BY series_id, obs_date) AS first_cursor
    FROM paged
    GROUP BY request_id, release_id, page_no)
SELECT *, lead(first_cursor) OVER (PARTITION BY request_id ORDER BY page_no) AS next_cursor,
       next_cursor IS NOT NULL AS has_more
FROM summed
