SELECT series_id, obs_date, realtime_start AS vintage_date, value,
       lag(value) OVER history AS previous_value,
       if(row_number() OVER history = 1, 'new', 'revised') AS change_kind
FROM {{versions}}
WINDOW history AS (PARTITION BY series_id, obs_date ORDER BY realtime_start)
QUALIFY change_kind = 'new' OR value IS DISTINCT FROM previous_value
