WITH vintages AS (
    SELECT DISTINCT series_id, realtime_start AS vintage_date
    FROM observations
    WHERE realtime_start BETWEEN DATE '2024-11-01' AND DATE '2024-12-31')
SELECT series_id, vintage_date, obs_date, value
FROM vintages JOIN {{periods}} USING (series_id)
WHERE vintage_date BETWEEN realtime_start AND realtime_end
