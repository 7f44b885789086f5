WITH RECURSIVE stored AS {{versions}},
newest AS (
    SELECT * FROM stored
    QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY realtime_start DESC) = 1),
queue AS (
    SELECT s.*, row_number() OVER (PARTITION BY series_id, obs_date ORDER BY day) AS turn
    FROM {{sightings}} s LEFT JOIN newest USING (series_id, obs_date)
    WHERE realtime_start IS NULL OR day > realtime_start),
-- The newest version of an observation after each of its sightings.
replay AS (
    SELECT series_id, obs_date, CAST(0 AS BIGINT) AS turn, realtime_start, realtime_end, value
    FROM (SELECT DISTINCT series_id, obs_date FROM queue) LEFT JOIN newest
        USING (series_id, obs_date)
    UNION ALL
    SELECT series_id, obs_date, turn, if(confirms, realtime_start, day),
           if(confirms, realtime_end, DATE '9999-12-31'), value
    FROM (SELECT q.*, r.realtime_start, r.realtime_end,
                 q.day <= r.realtime_end AND q.value IS NOT DISTINCT FROM r.value AS confirms
          FROM replay r
          JOIN queue q
            ON q.series_id = r.series_id AND q.obs_date = r.obs_date AND q.turn = r.turn + 1)),
opened AS (
    SELECT DISTINCT series_id, obs_date, realtime_start, realtime_end, value
    FROM replay ANTI JOIN stored USING (series_id, obs_date, realtime_start)
    WHERE turn > 0),
merged AS (
    SELECT *, lead(if(is_new, realtime_start, NULL)) OVER (
                  PARTITION BY series_id, obs_date ORDER BY realtime_start) AS replaced_on
    FROM (SELECT *, false AS is_new FROM stored UNION ALL SELECT *, true FROM opened))
SELECT series_id, obs_date, realtime_start, least(realtime_end, replaced_on - 1) AS realtime_end,
       value,
       CASE WHEN is_new THEN 'inserted'
            WHEN replaced_on <= merged.realtime_end THEN 'closed'
            ELSE 'kept' END AS merge_action
FROM merged
