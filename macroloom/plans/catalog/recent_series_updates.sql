SELECT series_id, CAST(row_number() OVER (ORDER BY updated DESC, series_id) AS INTEGER) AS position,
       title, updated AS last_updated, strftime(updated, '%Y-%m-%d') AS update_day,
       strftime(updated, '%H:%M') AS update_time
FROM (SELECT series_id, title, {{instant: last_updated}} AS updated FROM series_catalog)
WHERE update_time BETWEEN '13:00' AND '20:30'
QUALIFY position <= 1000
