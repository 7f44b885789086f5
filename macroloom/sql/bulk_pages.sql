/* the page of each bulk request of both logs */
(WITH asked AS {{calls: /v2/release/observations}},
 linked AS (
     SELECT *, max(if(position - 1 = coalesce(page_size, 1000), series_id || ',' || obs_date, NULL))
                   OVER (PARTITION BY source_table, request_id) AS next_cursor
     FROM {{bulk_rows: source_table, request_id}}
     WHERE position - 1 <= coalesce(page_size, 1000))
 SELECT source_table, request_id, series_id, obs_date, release_id, position, value,
        next_cursor IS NOT NULL AS has_more, next_cursor
 FROM linked
 WHERE position <= coalesce(page_size, 1000))
