SELECT *
FROM (SELECT series_id, obs_date,
             greatest(realtime_start, DATE '2023-07-01') AS realtime_start,
             least(realtime_end, DATE '2024-11-30') AS realtime_end,
             value
      FROM {{periods}}
      WHERE obs_date BETWEEN DATE '2020-01-01' AND DATE '2024-10-31')
WHERE realtime_start <= realtime_end
