SELECT series_id, realtime_start AS vintage_date,
       CAST(row_number() OVER vintages AS INTEGER) AS vintage_no,
       CAST(realtime_start - lag(realtime_start) OVER vintages AS INTEGER) AS days_since_previous,
       count(DISTINCT obs_date) AS observation_count,
       max(obs_date) AS newest_obs_date
FROM observations
GROUP BY series_id, realtime_start
WINDOW vintages AS (PARTITION BY series_id ORDER BY realtime_start)
