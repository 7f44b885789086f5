SELECT f.series_id, f.obs_date, released_on,
       greatest(-5, least(5, 100 * (v.value - f.value) / abs(f.value))) AS actual
FROM {{first_releases}} f
ASOF JOIN {{versions}} v
  ON v.series_id = f.series_id AND v.obs_date = f.obs_date AND v.realtime_start <= released_on + 90
WHERE f.series_id IN {{monthly_series}} AND f.value <> 0 AND v.value IS NOT NULL
  AND released_on - f.obs_date <= 120 AND released_on BETWEEN '2024-01-01' AND '2024-09-30'
