WITH periods AS {{periods}},
released AS (SELECT series_id, obs_date, min(realtime_start) AS released_on FROM periods
    GROUP BY ALL),
days AS (
    SELECT series_id, released_on AS day FROM released
    UNION SELECT series_id, DATE '9999-12-31' FROM released),
changes AS (
    SELECT series_id, day, obs_date,
           100 * (value / nullif(lag(value) OVER (PARTITION BY series_id, day ORDER BY obs_date), 0)
                  - 1) AS pch
    FROM days JOIN periods USING (series_id)
    WHERE day BETWEEN realtime_start AND realtime_end)
SELECT r.*, {{finite: at_first.pch}} AS first_pch, {{finite: today.pch}} AS latest_pch
FROM released r
LEFT JOIN changes at_first
       ON (at_first.series_id, at_first.obs_date, at_first.day)
        = (r.series_id, r.obs_date, r.released_on)
LEFT JOIN changes today
       ON (today.series_id, today.obs_date, today.day) = (r.series_id, r.obs_date,
           DATE '9999-12-31')
