SELECT series_id, obs_date, realtime_start, realtime_end, value,
       realtime_end = DATE '9999-12-31'
           AND realtime_start = max(realtime_start) OVER (PARTITION BY series_id, obs_date)
           AS is_current
FROM {{versions}}
