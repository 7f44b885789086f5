WITH rates AS (
    SELECT series_id, obs_date, value,
           first_value(series_id) OVER (
               PARTITION BY frequency ORDER BY popularity DESC NULLS LAST, series_id)
                   AS benchmark_id
    FROM {{current_rows}} JOIN series_catalog USING (series_id)
    WHERE units = 'Percent' AND value IS NOT NULL)
SELECT r.series_id, r.obs_date, r.benchmark_id, r.value - b.value AS spread, spread < 0 AS inverted
FROM rates r JOIN rates b ON b.series_id = r.benchmark_id AND b.obs_date = r.obs_date
WHERE r.series_id <> r.benchmark_id
