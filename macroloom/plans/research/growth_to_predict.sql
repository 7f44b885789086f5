WITH releases AS (
    SELECT * FROM {{first_releases}}
    WHERE series_id IN {{monthly_series}} AND day(obs_date) = 1 AND value > 0)
SELECT r.series_id, r.obs_date, greatest(-10, least(10, 100 * ln(r.value / p.value))) AS actual
FROM releases r
JOIN releases p ON p.series_id = r.series_id AND p.obs_date = r.obs_date - INTERVAL 1 MONTH
QUALIFY year(r.obs_date) = 2024 AND 4 = count(*) OVER (
    PARTITION BY r.series_id ORDER BY r.obs_date RANGE INTERVAL 3 MONTH PRECEDING)
