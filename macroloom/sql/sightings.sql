/* the last fetched value of each observation and day */
(SELECT series_id, obs_date, realtime_start AS day, value
 FROM {{fetched_observations}}
 WHERE realtime_start IS NOT NULL
 QUALIFY row_number() OVER (
     PARTITION BY series_id, obs_date, realtime_start ORDER BY response_id DESC, position DESC) = 1)
