WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, obs_date ORDER BY day)
            - row_number() OVER (PARTITION BY series_id, obs_date, value ORDER BY day) AS run
    FROM {{sightings}})
SELECT series_id, obs_date, min(day) AS realtime_start,
       coalesce(lead(min(day)) OVER (PARTITION BY series_id, obs_date ORDER BY min(day)) - 1,
                DATE '9999-12-31') AS realtime_end,
       value, max(day) AS last_seen, count(*) AS sighting_count
FROM numbered
GROUP BY series_id, obs_date, value, run
