SELECT series_id, CAST(date_trunc('week', obs_date) AS DATE) + 6 AS week_end, {{period_summary}}
FROM {{current_rows}} JOIN series_catalog USING (series_id)
WHERE lower(frequency_short) = 'd' AND value IS NOT NULL
GROUP BY series_id, week_end
