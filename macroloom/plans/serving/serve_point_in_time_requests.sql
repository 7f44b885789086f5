WITH asked AS (
    SELECT request_id, p ->> 'series_id' AS series_id, {{day: p ->> 'realtime_start'}} AS as_of
    FROM {{requests: /series/observations}}
    WHERE json_type(p, 'series_id') = 'VARCHAR' AND as_of = {{day: p ->> 'realtime_end'}})
SELECT a.*, obs_date, value, realtime_start AS vintage_date
FROM asked a
LEFT JOIN {{periods}} v
       ON v.series_id = a.series_id AND as_of BETWEEN realtime_start AND realtime_end
      AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY obs_date DESC) = 1
