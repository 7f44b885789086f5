WITH origins AS (
    SELECT last_day(DATE '2022-12-01' + to_months(CAST(3 * step AS INTEGER))) AS origin
    FROM range(8) AS quarters(step)),
known AS (
    SELECT series_id, origin, obs_date, value,
           obs_date = max(obs_date) OVER (PARTITION BY series_id, origin) AS is_newest,
           CAST(obs_date + INTERVAL 1 MONTH AS DATE) AS next_date
    FROM {{periods}} JOIN origins ON origin BETWEEN realtime_start AND realtime_end
    WHERE series_id IN {{monthly_series}} AND day(obs_date) = 1 AND value IS NOT NULL),
changes AS (
    SELECT k.*, k.value - p.value AS change
    FROM known k
    JOIN known p ON p.series_id = k.series_id AND p.origin = k.origin AND p.next_date = k.obs_date),
fits AS (
    SELECT c.series_id, c.origin, count(*) AS train_count,
           regr_intercept(c.change, p.change) AS a, regr_slope(c.change, p.change) AS b
    FROM changes c
    JOIN changes p ON p.series_id = c.series_id AND p.origin = c.origin AND p.next_date = c.obs_date
    GROUP BY c.series_id, c.origin
    HAVING count(*) >= 24 AND stddev_samp(p.change) > 1e-6)
SELECT series_id, origin, next_date AS target_date, train_count, value + a + b * change AS forecast,
       value AS naive_forecast, actual
FROM fits
JOIN changes USING (series_id, origin)
LEFT JOIN (SELECT series_id, obs_date AS next_date, value AS actual FROM {{first_releases}})
     USING (series_id, next_date)
WHERE is_newest
