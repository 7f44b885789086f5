/* versions, each ending before its successor starts */
(SELECT series_id, obs_date, realtime_start, value,
        least(realtime_end, lead(realtime_start) OVER (
            PARTITION BY series_id, obs_date ORDER BY realtime_start) - 1) AS realtime_end
 FROM {{versions}})
