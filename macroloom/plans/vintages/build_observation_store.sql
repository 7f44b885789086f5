WITH landed AS (
    SELECT series_id, obs_date, realtime_start, count(DISTINCT row_id) AS landings
    FROM observations
    GROUP BY ALL),
sound AS (
    SELECT *, lead(realtime_start) OVER (
                  PARTITION BY series_id, obs_date ORDER BY realtime_start) AS next_start
    FROM {{versions}} JOIN landed USING (series_id, obs_date, realtime_start)
    WHERE realtime_end >= realtime_start)
SELECT series_id, obs_date, realtime_start, least(realtime_end, next_start - 1) AS realtime_end,
       value, coalesce(next_start <= sound.realtime_end, false) AS was_cut, landings
FROM sound
