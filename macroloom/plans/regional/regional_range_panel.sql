WITH kept AS (
    SELECT * FROM {{regional_entries}}
    WHERE season = 'NSA' AND obs_date BETWEEN DATE '2021-01-01' AND DATE '2024-06-30')
SELECT series_group, obs_date, shape_id, season IS NOT NULL AS matched, series_id, value
FROM (SELECT DISTINCT series_group, region_type, obs_date FROM kept)
JOIN (SELECT *, name AS region_name FROM region_shapes) USING (region_type)
LEFT JOIN kept USING (series_group, region_type, obs_date, region_name)
