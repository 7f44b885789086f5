WITH daily AS (SELECT series_id FROM series_catalog WHERE lower(frequency_short) = 'd')
SELECT series_id, CAST(date_trunc('week', obs_date) AS DATE) + 6 AS week_end, {{period_summary}}
FROM {{current_rows}} JOIN daily USING (series_id)
WHERE value IS NOT NULL
  AND week_end < (SELECT greatest(max(obs_date) - 7, DATE '1970-01-01')
                  FROM observations JOIN daily USING (series_id))
GROUP BY series_id, week_end
