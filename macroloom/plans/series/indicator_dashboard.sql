WITH readings AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY obs_date DESC) AS age
    FROM {{current_rows}}
    WHERE value IS NOT NULL)
SELECT latest.series_id, title, units, latest.obs_date AS latest_date, latest.value AS latest_value,
       latest.realtime_start AS published_on, latest.value - former.value AS last_move,
       min(recent.value) AS year_low, max(recent.value) AS year_high
FROM readings latest
JOIN readings recent ON recent.series_id = latest.series_id
    AND latest.obs_date - recent.obs_date < 365
LEFT JOIN readings former ON former.series_id = latest.series_id AND former.age = 2
LEFT JOIN series_catalog c ON c.series_id = latest.series_id
WHERE latest.age = 1
GROUP BY ALL
