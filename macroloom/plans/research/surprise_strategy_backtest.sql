WITH moves AS (
    SELECT series_id, obs_date, lag(obs_date) OVER in_order AS opened,
           value - lag(value) OVER in_order AS move
    FROM {{first_releases}} JOIN series_catalog USING (series_id)
    WHERE lower(frequency_short) = 'd' AND value IS NOT NULL
    WINDOW in_order AS (PARTITION BY series_id ORDER BY obs_date)
    QUALIFY opened IS NOT NULL),
gains AS (
    SELECT series_id, obs_date, release_day AS signal_day,
           CASE WHEN index_value > 1e-6 THEN 1 WHEN index_value < -1e-6 THEN -1 ELSE 0 END
               AS exposure,
           exposure * move AS gain
    FROM moves ASOF LEFT JOIN {{surprises}} ON opened > release_day),
totals AS (
    SELECT *, sum(gain) OVER (PARTITION BY series_id ORDER BY obs_date) AS total_gain FROM gains)
SELECT *, greatest(max(total_gain) OVER (PARTITION BY series_id ORDER BY obs_date), 0) - total_gain
              AS drawdown
FROM totals
