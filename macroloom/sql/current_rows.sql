/* the value now in force of every observation */
(SELECT series_id, obs_date, {{number: value}} AS value, realtime_start
 FROM observations
 QUALIFY row_number() OVER (
             PARTITION BY series_id, obs_date ORDER BY realtime_start DESC, row_id DESC) = 1
     AND realtime_end = DATE '9999-12-31')
