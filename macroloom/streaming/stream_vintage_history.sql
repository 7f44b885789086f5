WITH starts AS (
    SELECT * FROM {{versions}}
    WINDOW history AS (PARTITION BY series_id, obs_date ORDER BY realtime_start)
    QUALIFY row_number() OVER history = 1 OR value IS DISTINCT FROM lag(value) OVER history)
SELECT series_id, obs_date, realtime_start,
       coalesce(lead(realtime_start) OVER (PARTITION BY series_id, obs_date
           ORDER BY realtime_start) - 1,
                DATE '9999-12-31') AS realtime_end,
       value
FROM starts
